"""Five-stage pipeline that converts raw documents to token IDs.

Each stage takes a Spark session, the previous stage's output and the corpus table directory.
All but the last return the columns of `documents`; extra columns are dropped. Empty input produces
empty output, and every stage processes texts of any length without truncation. Nulls in `source`
and `n_chars` pass through; each stage documents how it handles other edge cases.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, size, when

from tillbook.functions.columns import fill_null
from tillbook.llm import bpe
from tillbook.llm.corpus import DOCUMENT_COLUMNS, read_benchmark, read_documents
from tillbook.llm.decontamination import drop_contaminated
from tillbook.llm.jaccard_join import drop_near_duplicates
from tillbook.llm.language_id import identify_languages, train_language_model
from tillbook.llm.substring_dedup import deduplicate_substrings
from tillbook.llm.vocabulary import Vocabulary
from tillbook.llm.workspace import (
    with_small_batches,
    keeps_only_its_result,
    release_finished_plans,
    stored,
)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_memory_cleanup(function: Stage) -> Stage:
    """Wrap a stage so that driver and executor memory usage does not accumulate across stages."""

    @wraps(function)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        release_finished_plans(spark)
        return with_small_batches(function(spark, docs, sf_dir))

    return wrapper


@_with_memory_cleanup
def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the document labels and drop the documents it rejects.

    Texts that are null or contain no letters are dropped. If there is no usable training data, all
    rows are kept. A null `lang` is filled with the prediction. Duplicate rows and rows with a null
    ID get no special handling.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    model = train_language_model(docs)
    if not model.languages:
        return docs
    return (
        identify_languages(docs, model)
        .filter(~col("rejected"))
        .withColumn("lang", coalesce("lang", "lang_pred"))
        .select(*DOCUMENT_COLUMNS)
    )


@_with_memory_cleanup
def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicate documents, keeping the smallest ID in each cluster.

    Duplicate rows are reduced to one. Rows with a null ID or no words are kept.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


@_with_memory_cleanup
def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in earlier documents and recompute `n_chars`.

    Documents whose entire text is removed are dropped. Rows with a null ID and null or short texts
    are unchanged. Duplicate rows produce identical output.
    """
    has_removed_words = col("n_removed_words") > 0
    return (
        deduplicate_substrings(docs.select(*DOCUMENT_COLUMNS))
        .filter(~has_removed_words | (col("text") != ""))
        .withColumn(
            "n_chars", when(has_removed_words, length("text")).otherwise(col("n_chars"))
        )
        .select(*DOCUMENT_COLUMNS)
    )


@_with_memory_cleanup
def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain a benchmark item.

    Rows with no ID or no text are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read_benchmark(spark, sf_dir)
    )


@_with_memory_cleanup
def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as `token_ids` and flag whether they decode back to the original text.

    Null text is treated as empty and has no tokens. Every input row produces one output row,
    including duplicates and rows with a null ID.
    """
    vocabulary = Vocabulary.load()
    decoded = bpe.decode(col("token_ids"), vocabulary)
    return bpe.encode(docs, vocabulary).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        size("token_ids").cast("bigint").alias("n_tokens"),
        (decoded == fill_null("text", "").cast("binary")).alias("round_trips"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", tokenize),
]


@keeps_only_its_result
def _run_stages(docs: DataFrame, sf_dir: str) -> DataFrame:
    spark = docs.sparkSession
    for stage_index, (_, stage) in enumerate(STAGES):
        docs = stage(spark, stored(docs) if stage_index else docs, sf_dir)
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on `documents`, materializing each stage's output to shared storage."""
    return _run_stages(read_documents(spark, sf_dir), sf_dir)
