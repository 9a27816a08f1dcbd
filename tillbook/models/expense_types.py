"""Suggest a type for expenses that were entered without one.

A naive Bayes classifier represents each expense as a bag of tokens: the words in its description,
its amount bucket, its source and its week of the month. Feature hashing makes the model's size
depend only on the number of expense types.
"""

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    concat_ws,
    dayofmonth,
    desc,
    lit,
    log2,
    lower,
    regexp_extract_all,
    signum,
)

from tillbook import defaults
from tillbook.functions.columns import fill_null
from tillbook.functions.text import folded
from tillbook.functions.times import timestamp_literal
from tillbook.schemas import EXPENSES
from tillbook.sources.tables import TableSource, open_tables

NUM_HASHED_FEATURES = 1 << 14
SMOOTHING = 0.001


def _feature_tokens() -> Column:
    """Tokenize an expense, dropping digits from the description as receipt numbers never repeat."""
    words = regexp_extract_all(lower(fill_null("description", "")), lit(r"\p{L}+"), 0)
    total = col("total").cast("double")
    categorical_features = {
        "amount": signum(total) * ceil(log2(1 + F.abs(total))),
        "source": col("source_name"),
        "week": ceil(dayofmonth("expense_datetime") / 7),
    }
    categorical_tokens = (
        concat_ws("=", lit(name), value.cast("string"))
        for name, value in categorical_features.items()
    )
    return concat(words, array(*categorical_tokens))


def suggest_expense_types(
    spark: SparkSession,
    source: TableSource,
    *,
    cutoff: datetime = defaults.EXPENSE_CUTOFF,
    max_types: int = 500,
) -> DataFrame:
    """Predict a type for each unlabeled expense, training on labeled expenses before the cutoff.

    Labeled expenses on or after the cutoff are also scored, so that accuracy can be measured.
    Types are free text, so training uses only the `max_types` most frequent to bound model size.
    """
    expenses = (
        open_tables(spark, source)
        .read(EXPENSES)
        .withColumns({"known_type": folded("type"), "clues": _feature_tokens()})
    )
    is_training = col("type").isNotNull() & (
        col("expense_datetime") < timestamp_literal(cutoff)
    )
    training = expenses.filter(is_training)
    scoring = expenses.filter(~is_training)

    type_counts = (
        training.groupBy("known_type").count().orderBy(desc("count"), "known_type")
    )
    top_types = [row.known_type for row in type_counts.limit(max_types).collect()]
    training = training.filter(col("known_type").isin(top_types))
    indexer = StringIndexer(inputCol="known_type", outputCol="label").fit(training)
    (labels,) = indexer.labelsArray
    if not labels:
        return scoring.select(
            "id", "known_type", lit(None).cast("string").alias("suggested_type")
        )

    pipeline = Pipeline(
        stages=[
            HashingTF(
                inputCol="clues",
                outputCol="features",
                numFeatures=NUM_HASHED_FEATURES,
                binary=True,
            ),
            NaiveBayes(smoothing=SMOOTHING),
            IndexToString(
                inputCol="prediction", outputCol="suggested_type", labels=list(labels)
            ),
        ]
    )
    model = pipeline.fit(indexer.transform(training))
    return model.transform(scoring).select("id", "known_type", "suggested_type")
