"""Document quality classifier: an additive model trained on text features and labels.

Features are extracted on the executors, and the model is fitted on a bounded sample. The model is
just a few small lookup tables, so scoring is a narrow transformation that sums one lookup per term.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, struct

from tillbook.llm.additive_model import AdditiveModel, fit_additive_model
from tillbook.llm.arrays import to_list_array
from tillbook.llm.expressions import uniform_hash, expand_struct
from tillbook.llm.text_features import FEATURES, extract_text_features
from tillbook.llm.workspace import stored


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    return to_list_array(
        extract_text_features(texts).ravel(), np.arange(len(texts) + 1) * len(FEATURES)
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 100_000,
    interactions: int = 8,
) -> AdditiveModel:
    """Train a quality model on the text of a sample of at most `max_rows` labelled documents.

    `labels` has `doc_id` and a `quality` of 0 or 1; other values and labels with no matching
    document are ignored. Multiple labels for a document are averaged. If there are no valid
    labels, the model always scores 0.5. `interactions` is the number of feature pairs.
    """
    valid_labels = labels.filter(
        col("doc_id").isNotNull() & col("quality").cast("int").isin(0, 1)
    )
    # Pre-filter so the final sort sees about `max_rows` rows, regardless of the label count.
    sampled_labels = stored(
        valid_labels.filter(uniform_hash("doc_id") * valid_labels.count() < max_rows)
        .groupBy("doc_id")
        .agg(avg(col("quality").cast("int")).alias("label"))
        .orderBy(uniform_hash("doc_id"))
        .limit(max_rows)
    )
    features = arrow_udf(_extract_feature_lists, "array<float>")("text").alias(
        "features"
    )
    training_data = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(uniform_hash("doc_id").alias("draw"), "label", features)
        .orderBy("draw", "features")
        .limit(max_rows)
        .toArrow()
    )
    feature_matrix = (
        training_data["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(
        feature_matrix, training_data["label"].to_numpy(), interactions
    )


def score_quality(
    docs: DataFrame, model: AdditiveModel, *, threshold: float = 0.7
) -> DataFrame:
    """Score each row of `docs` with the probability that its full `text` would be labelled 1.

    Adds `score` and `predicted` (1 if `score` >= `threshold`, else 0), overwriting any columns with
    those names. Other columns are preserved and are not used as features. Null text is scored as
    empty. Every row is scored, including duplicates and rows without an id. Empty input returns an
    empty DataFrame.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(extract_text_features(texts)))

    scored = expand_struct(docs, struct(score("text").alias("score")))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
