"""Jobs that run the operators on a folder of corpus tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lit,
    sha2,
    size,
    substr,
    substring_index,
    to_json,
    transform,
)

from tillbook.llm import bpe
from tillbook.llm.collocations import mine_collocations
from tillbook.llm.corpus import (
    is_held_out,
    read_benchmark,
    read_documents,
    read_quality_labels,
)
from tillbook.llm.decontamination import find_contamination
from tillbook.llm.identifiers import SEED_PATTERNS
from tillbook.llm.jaccard_join import jaccard_components
from tillbook.llm.language_id import identify_languages, train_language_model
from tillbook.llm.licences import scan_licences
from tillbook.llm.packing import pack_texts, write_sequences
from tillbook.llm.personal_data import find_personal_data
from tillbook.llm.quality_classifier import score_quality, train_quality_model
from tillbook.llm.quality_rules import apply_quality_rules
from tillbook.llm.substring_dedup import deduplicate_substrings
from tillbook.llm.vocabulary import Vocabulary
from tillbook.llm.workspace import with_small_batches
from tillbook.storage.scratch import ScratchSpace


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts and whether it passes the rules for its language and source."""
    return apply_quality_rules(read_documents(spark, folder))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return every (document, benchmark item) pair where the document contains the item."""
    return find_contamination(
        read_documents(spark, folder), read_benchmark(spark, folder)
    )


def bpe_round_trips(
    spark: SparkSession, folder: str, *, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    vocabulary = Vocabulary.load(folder=tokenizers)
    token_ids = col("token_ids")
    ids_csv = substring_index(substr(to_json(token_ids), lit(2)), "]", 1)
    return bpe.encode(read_documents(spark, folder), vocabulary).select(
        "doc_id",
        size(token_ids).cast("bigint").alias("n_tokens"),
        sha2(ids_csv, 256).alias("ids_sha256"),
        sha2(bpe.decode(token_ids, vocabulary), 256).alias("decoded_sha256"),
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    docs = read_documents(spark, folder)
    model = train_language_model(docs.filter(~is_held_out()))
    return identify_languages(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    docs = read_documents(spark, folder)
    model = train_quality_model(
        docs, read_quality_labels(spark, folder).filter(~is_held_out())
    )
    return score_quality(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the known licences that each document matches or contains."""
    return scan_licences(read_documents(spark, folder))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents at 85% Jaccard similarity of 4-word shingles."""
    docs = read_documents(spark, folder)
    return jaccard_components(docs, shingle_words=4, threshold=0.85)


def deduplicated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate paragraphs and passages from each document and report what was removed."""
    deduplicated = deduplicate_substrings(
        read_documents(spark, folder).select("doc_id", "text")
    )
    return with_small_batches(
        deduplicated.withColumn("changed", col("n_removed_words") > 0)
    )


def packed_sequences(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Pack all documents into training sequences and write them to `output` or a scratch folder."""
    sequences = pack_texts(
        read_documents(spark, folder), Vocabulary.load(folder=tokenizers)
    )
    return write_sequences(sequences, output or f"{ScratchSpace(spark).path}/sequences")


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 2,000 collocations per language by association score."""
    return mine_collocations(read_documents(spark, folder))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the `SEED_PATTERNS` kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(span_strings, ",")

    return find_personal_data(read_documents(spark, folder)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in SEED_PATTERNS
        ),
        sha2(serialize_spans(filter_spans(*SEED_PATTERNS)), 256).alias("base_sha256"),
        serialize_spans(col("pii")).alias("spans"),
        size("pii").cast("bigint").alias("n_spans"),
    )
