import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.texts import documents, random_text
from tests.support import bag, create_df
from tillbook.llm.additive_model import L2_REGULARIZATION, _fit_tree, fit_additive_model
from tillbook.llm.corpus import is_held_out, read_documents, read_quality_labels
from tillbook.llm.quality_classifier import score_quality, train_quality_model
from tillbook.llm.queries import quality_scores
from tillbook.llm.text_features import FEATURES, extract_text_features

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_learning_xor_requires_an_interaction_term():
    features = np.random.default_rng(0).normal(size=(3000, 4))
    labels = ((features[:, 1] > 0) != (features[:, 3] > 0)).astype(float)

    def compute_accuracy(model) -> float:
        return np.mean((model.probabilities(features[2000:]) > 0.5) == labels[2000:])

    interaction_model = fit_additive_model(
        features[:2000], labels[:2000], interactions=1
    )
    assert (
        interaction_model.terms[-1].features == (1, 3)
        and compute_accuracy(interaction_model) > 0.93
    )
    assert (
        compute_accuracy(
            fit_additive_model(features[:2000], labels[:2000], interactions=0)
        )
        < 0.6
    )


def test_extracts_expected_feature_values():
    null_vector, text_vector = extract_text_features(
        pa.array([None, "Go, go 42.\nGo, go 42.\n#hashtag"])
    )
    features = dict(zip(FEATURES, text_vector))
    assert not null_vector.any()
    assert (features["words"], features["longest_word"]) == (7, 8)
    assert (
        features["distinct_lines"] == features["finished_lines"] == pytest.approx(2 / 3)
    )
    assert features["distinct_1_grams"] == pytest.approx(4 / 7)
    assert features["digits"] == pytest.approx(4 / 30)


def test_job_is_accurate_on_holdout_set_without_label_leakage(
    spark, sample_data, tmp_path
):
    data_dir = str(sample_data / "sf0.01")
    labels_df = read_quality_labels(spark, data_dir)
    flipped_label = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels_df.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    read_documents(spark, data_dir).repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    scores_df = quality_scores(spark, str(tmp_path))
    assert bag(scores_df) == bag(quality_scores(spark, data_dir))
    holdout_rows = scores_df.filter("held_out").join(labels_df, "doc_id").collect()
    assert np.mean([row.predicted == row.quality for row in holdout_rows]) > 0.95


def test_scores_edge_case_rows(spark):
    rows = [(n, random_text(60, n) if n % 2 else "$$$ " * 60) for n in range(40)]
    rows += [
        (50, None),
        (51, ""),
        (52, random_text(40_000, "long")),
        (None, rows[1][1]),
        rows[1],
    ]
    labels = [
        *((n, n % 2) for n in range(40)),
        (1, 1),
        (2, None),
        (None, 1),
        (4, 7),
        (99, 0),
    ]
    docs = documents(spark, rows).withColumns({"score": lit("?"), "label": lit(5)})
    scored = score_quality(
        docs, train_quality_model(docs, create_df(spark, LABEL_SCHEMA, labels))
    ).collect()
    assert [row.predicted for row in scored[:40]] == [n % 2 for n in range(40)]
    assert all(0 <= row.score <= 1 and row.label == 5 for row in scored)
    assert scored[40].score == scored[41].score
    assert scored[43].score == scored[44].score == scored[1].score


def test_score_defaults_to_one_half_without_labels(spark):
    docs = documents(spark, [(1, "text")])
    model = train_quality_model(docs, create_df(spark, LABEL_SCHEMA, []))
    assert bag(score_quality(docs, model)) == bag([(1, "text", 0.5, 0)])
    assert score_quality(docs, model, threshold=0.5).first().predicted == 1
    assert score_quality(documents(spark, []), model).collect() == []


def test_vectorised_scores_match_row_by_row_lookup():
    features = np.random.default_rng(1).integers(6, size=(400, 3)).astype(float)
    labels = (features[:, 0] * features[:, 1] > 3 + features[:, 2]).astype(float)
    model = fit_additive_model(features, labels, interactions=2)
    assert {len(term.features) for term in model.terms} == {1, 2}
    rows = np.vstack([features[:40], features[:40] + 0.5, [[-9, 99, 2]]])
    for row, probability in zip(rows, model.probabilities(rows), strict=True):
        log_odds = model.intercept
        for term in model.terms:
            axes = zip(term.features, term.edges)
            log_odds += term.table[
                tuple(
                    sum(edge < row[feature] for edge in edges)
                    for feature, edges in axes
                )
            ]
        assert probability == pytest.approx(1 / (1 + math.exp(-log_odds)))


@pytest.mark.parametrize("seed", range(5))
def test_decision_stump_selects_best_split(seed):
    rng = np.random.default_rng(seed)
    gradients = rng.normal(size=(5, 7))
    hessians = rng.random((5, 7))

    def compute_leaf_value(mask):
        return gradients[mask].sum() / (hessians[mask].sum() + L2_REGULARIZATION)

    split_masks = [
        indices < threshold
        for indices in np.indices(gradients.shape)
        for threshold in range(7)
    ]
    stumps = [
        np.where(mask, compute_leaf_value(mask), compute_leaf_value(~mask))
        for mask in split_masks
    ]
    best_stump = max(stumps, key=lambda table: (table * gradients).sum())
    assert _fit_tree(gradients, hessians, depth=1) == pytest.approx(best_stump)
