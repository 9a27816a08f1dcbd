"""Corpus table schemas and readers, and the train/held-out split."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
CONVERSATION_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

# ISO 639 code for an undetermined language.
UNDETERMINED_LANG = "und"

NUM_FOLDS = 4
HELD_OUT_FOLD = 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(DOCUMENT_SCHEMA).parquet(f"{data_dir}/documents.parquet")


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(CONVERSATION_SCHEMA).parquet(
        f"{data_dir}/conversations.parquet"
    )


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/benchmark.parquet").select("item_id", "text")


def read_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality")


def is_held_out() -> Column:
    """Return whether `doc_id` hashes to the held-out fold, which is excluded from all training."""
    return (
        crc32(col("doc_id").cast("string").cast("binary")) % NUM_FOLDS == HELD_OUT_FOLD
    )
