"""Detect licences by the digest of their canonical text.

Matching is a join on digests, so it is always exact: a single added "not" prevents a match. In
addition to each full text, every span of lines with the same prefix and length as a known licence
is looked up. This finds a header above code or a notice below prose without hashing every span.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    bool_or,
    broadcast,
    col,
    collect_set,
    concat_ws,
    count,
    exists,
    explode,
    make_valid_utf8,
    sort_array,
    struct,
    xxhash64,
)

from tillbook.functions.columns import fill_null, fill_null_array
from tillbook.llm.canonical import (
    PREFIX_LENGTH,
    Fingerprint,
    canonicalize_lines,
    compute_fingerprint,
)
from tillbook.llm.expressions import expand_struct
from tillbook.llm.licence_digests import FULL_TEXT_FINGERPRINTS
from tillbook.llm.licence_texts import iter_licence_variants
from tillbook.llm.workspace import stored
from tillbook.operators.joins import lookup_join

# Broadcast the catalog if it has at most this many digests (about 50 MB).
MAX_BROADCAST_DIGESTS = 500_000

# Number of bits in the Bloom filter of catalog prefixes and lengths, regardless of catalog size.
FILTER_SLOTS = 1 << 20

SPAN_SCHEMA = "doc_id bigint, version bigint, start bigint, end bigint, is_whole boolean, digest string"
SPAN_COLUMNS = [field.split()[0] for field in SPAN_SCHEMA.split(", ")]


def load_builtin_catalog(spark: SparkSession) -> DataFrame:
    """Return the built-in catalog, with a `licence` and fingerprint row for each text variant."""
    entries = [
        *FULL_TEXT_FINGERPRINTS,
        *(
            (licence, *compute_fingerprint(text))
            for licence, text in iter_licence_variants()
        ),
    ]
    columns = dict(zip(("licence", *Fingerprint._fields), zip(*entries), strict=True))
    return spark.createDataFrame(pa.table(columns))


def build_licence_catalog(texts: DataFrame) -> DataFrame:
    """Build a catalog with the schema of `load_builtin_catalog` from `licence` and `text` rows."""

    @arrow_udf("opening string, length bigint, digest string")
    def fingerprint_udf(batch: pa.Array) -> pa.Array:
        return pa.array([compute_fingerprint(text.as_py())._asdict() for text in batch])

    fingerprinted = expand_struct(
        texts.select("licence", "text"), fingerprint_udf(_sanitize_utf8("text"))
    )
    return fingerprinted.drop("text")


def _sanitize_utf8(col_name: str) -> Column:
    return make_valid_utf8(fill_null(col_name, ""))


def _build_span_filter(catalog: DataFrame) -> bytes:
    """Build a single-hash Bloom filter of the catalog's prefixes and (prefix, length) pairs."""
    filter_key = explode(array("opening", concat_ws(":", "opening", "length"))).alias(
        "mark"
    )
    slots = catalog.select(filter_key).select(
        F.crc32(col("mark").cast("binary")) % FILTER_SLOTS
    )
    bitmap = np.zeros(FILTER_SLOTS, bool)
    bitmap[slots.distinct().toArrow()[0].to_numpy()] = True
    return np.packbits(bitmap, bitorder="little").tobytes()


def _find_candidate_spans(
    canonical: str, line_offsets: list[int], marked: bytes, longest: int
) -> set[tuple]:
    """Return (start, end) for the full text and each span of lines passing the `marked` filter."""

    def might_contain(key: str) -> bool:
        byte, bit = divmod(crc32(key.encode()) % FILTER_SLOTS, 8)
        return bool(marked[byte] >> bit & 1)

    spans = {(0, len(canonical))}
    for start_line, start in enumerate(line_offsets):
        prefix = canonical[start : start + PREFIX_LENGTH]
        max_span_length = longest if might_contain(prefix) else PREFIX_LENGTH
        for end_line in range(start_line + 1, len(line_offsets)):
            if (length := line_offsets[end_line] - start) > max_span_length:
                break
            if might_contain(f"{prefix[:length]}:{length}"):
                spans.add((start, start + length))
    return spans


def _hash_candidate_spans(
    batches: Iterator[pa.RecordBatch], marked: bytes, longest: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        span_records = []
        for row_idx, text in enumerate(batch["text"]):
            lines = canonicalize_lines(text.as_py())
            canonical = "".join(lines)
            line_offsets = [0, *accumulate(map(len, lines))]
            for start, end in _find_candidate_spans(
                canonical, line_offsets, marked, longest
            ):
                digest = Fingerprint.of(canonical[start:end]).digest
                span_records.append(
                    (row_idx, start, end, end - start == len(canonical), digest)
                )
        if span_records:
            row_indices, *value_cols = map(pa.array, zip(*span_records))
            key_cols = batch.drop_columns("text").take(row_indices).columns
            yield pa.record_batch([*key_cols, *value_cols], names=SPAN_COLUMNS)


def _outermost_licences(matches: Column) -> Column:
    """Return the sorted, distinct licences of the matches not nested in a longer match."""

    def is_nested_in(match: Column, other: Column) -> Column:
        is_longer = other.end - other.start > match.end - match.start
        return is_longer & (other.start <= match.start) & (match.end <= other.end)

    outermost = F.filter(
        matches,
        lambda match: ~exists(matches, lambda other: is_nested_in(match, other)),
    )
    return sort_array(array_distinct(outermost["licence"]))


def scan_licences(
    docs: DataFrame,
    catalog: DataFrame | None = None,
    *,
    max_broadcast_digests: int = MAX_BROADCAST_DIGESTS,
) -> DataFrame:
    """Match each full text, and each span of whole lines in it, against a licence catalog.

    `catalog` comes from `build_licence_catalog` and defaults to `load_builtin_catalog`. Returns
    `doc_id`, the sorted `licences` found, and `is_licence_text`, which is true if the full text
    matches a catalog entry. Matches nested in a longer match, such as a licence's sample notice,
    are ignored.

    A null or empty text has no licences, and long texts are never truncated. A text listed under
    several licences gets all of them; catalog rows with a null `licence` or an empty canonical text
    are ignored. Every row gets a result, including duplicates and rows with a null id. Other
    columns are ignored, and empty input returns an empty DataFrame.
    """
    if catalog is None:
        catalog = load_builtin_catalog(docs.sparkSession)
    catalog = stored(
        catalog.filter(col("licence").isNotNull() & (col("length") > 0)).distinct()
    )
    catalog_size, max_length = catalog.agg(
        count("*"), fill_null(F.max("length"), 0)
    ).first()
    hash_spans = partial(
        _hash_candidate_spans, marked=_build_span_filter(catalog), longest=max_length
    )
    texts = docs.select(
        col("doc_id").cast("bigint"),
        xxhash64("text").alias("version"),
        _sanitize_utf8("text").alias("text"),
    )
    spans = texts.mapInArrow(hash_spans, SPAN_SCHEMA)
    digests = catalog.select("digest", "licence")
    if catalog_size <= max_broadcast_digests:
        matches = spans.join(broadcast(digests), "digest")
    else:
        matches = lookup_join(stored(spans), digests, ["digest"], spread_by=["doc_id"])
    row_key = struct("doc_id", "version").alias("row")
    matches_by_doc = matches.groupBy(row_key).agg(
        collect_set(struct("start", "end", "licence")).alias("matches"),
        bool_or("is_whole").alias("is_whole"),
    )
    return (
        texts.select(row_key)
        .join(matches_by_doc, "row", "left")
        .select(
            "row.doc_id",
            fill_null_array(_outermost_licences(col("matches"))).alias("licences"),
            fill_null("is_whole", False).alias("is_licence_text"),
        )
    )
