"""Blocking keys that co-locate all similar texts and prune unique ones.

With shingles ordered from rare to common, two similar sets overlap enough that their first shared
shingle falls in a short prefix of both. This is the prefix filter of Chaudhuri et al., "A Primitive
Operator for Similarity Joins in Data Cleaning" (ICDE 2006). A text's rarest shingles are therefore
sufficient as blocking keys. A text whose rarest shingles are all unique to it has no match, and a
passage quoted by many texts produces no keys for them.

Any global ordering is valid, so a coarse one is used: by ceil(log2(frequency)), then by the first
text containing the shingle. The shingles of a near-duplicate group then fall into a few equivalence
classes regardless of the group's size, and each class becomes one key.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tillbook.llm.arrays import mixed, find_run_offsets, iter_text_slices
from tillbook.llm.similarity import Similarity
from tillbook.llm.words import WordBatch
from tillbook.operators.joins import join_on

# Target number of shingle occurrences per bucket. Each task counts one bucket at a time.
SHINGLES_PER_BUCKET = 2_000_000

# A shingle is hot if it fills HOT_FRACTION of a bucket. It is detected in a sample sized for
# HOT_SAMPLE_HITS expected occurrences, then salted across all buckets to avoid skew.
HOT_FRACTION = 0.25
HOT_SAMPLE_HITS = 32
MAX_HOT_SHINGLES = 1_000_000

# Shingles are shuffled as a bucket and a 32-bit tag. Shingles that collide on both are counted as
# one, which can only add keys.
PACKED_SHINGLES_SCHEMA = "bucket bigint, tags binary, owners binary"
SHARED_SHINGLES_SCHEMA = "owner bigint, level int, key bigint, shingles bigint"


def _iter_shingles(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, ...]]:
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            shingle_sets = WordBatch(batch["text"][row_slice]).shingle_sets(width)
            yield shingle_sets.hashes, np.repeat(
                batch["owner"][row_slice].to_numpy(), shingle_sets.sizes
            )


def _extract_tags(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for hashes, _ in _iter_shingles(batches, width):
        yield pa.record_batch({"tag": hashes.astype(np.int32)})


def _estimate_hot_tags(
    texts: DataFrame, width: int, text_count: int, hot_threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted tags of hot shingles and their estimated frequencies."""
    if text_count < hot_threshold:
        return np.empty(0, np.int32), np.empty(0, np.int64)
    fraction = min(1.0, HOT_SAMPLE_HITS / hot_threshold)
    sampled_tags = texts.sample(fraction, seed=0).mapInArrow(
        partial(_extract_tags, width=width), "tag int"
    )
    counts = (
        sampled_tags.groupBy("tag")
        .count()
        .filter(col("count") >= fraction * hot_threshold / 2)
    )
    hot = counts.orderBy(desc("count")).limit(MAX_HOT_SHINGLES).toArrow().sort_by("tag")
    return (
        hot["tag"].to_numpy(),
        np.ceil(hot["count"].to_numpy() / fraction).astype(np.int64) + 1,
    )


def _pack_shingles_by_bucket(
    batches: Iterator[pa.RecordBatch], width: int, bucket_count: int, hot: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Pack the shingles of each slice of texts into one row per bucket."""
    codec = pa.Codec("zstd")
    for hashes, owners in _iter_shingles(batches, width):
        tags = hashes.astype(np.int32)
        is_hot = np.isin(tags, hot.value[0])
        hashes[is_hot] = mixed(hashes[is_hot] + owners[is_hot].view(np.uint64))
        buckets = ((hashes >> 32) % bucket_count).astype(
            np.min_scalar_type(bucket_count)
        )
        order = np.argsort(buckets, kind="stable")
        tags, owners, buckets = tags[order], owners[order], buckets[order]
        offsets = find_run_offsets(buckets)
        owner_deltas = np.diff(owners, prepend=0)
        owner_deltas[offsets[:-1]] = owners[offsets[:-1]]
        spans = list(pairwise(offsets.tolist()))
        packed_owners = [
            codec.compress(owner_deltas[start:end], asbytes=True)
            for start, end in spans
        ]
        yield pa.record_batch(
            {
                "bucket": buckets[offsets[:-1]].astype(np.int64),
                "tags": pa.array(
                    [tags[start:end].tobytes() for start, end in spans], pa.binary()
                ),
                "owners": pa.array(packed_owners, pa.binary()),
            }
        )


def _unpack_bucket(packed_rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode a bucket into its sorted tags and their corresponding owners."""
    codec, tags = pa.Codec("zstd"), packed_rows["tags"].to_pylist()
    owners = [
        np.cumsum(
            np.frombuffer(codec.decompress(packed_deltas, 2 * len(tag_bytes)), np.int64)
        )
        for tag_bytes, packed_deltas in zip(tags, packed_rows["owners"].to_pylist())
    ]
    tags = np.frombuffer(b"".join(tags), np.int32)
    order = np.argsort(tags)
    return tags[order], np.concatenate(owners)[order]


def _count_shared_shingles(packed_rows: pa.Table, hot: Broadcast) -> pa.Table:
    """Count each owner's non-unique shingles, grouped by frequency level and key."""
    tags, owners = _unpack_bucket(packed_rows)
    offsets = find_run_offsets(tags)
    tags = tags[offsets[:-1]]
    counts = np.diff(offsets)
    keys = mixed(~np.minimum.reduceat(owners, offsets[:-1]).view(np.uint64)).view(
        np.int64
    )

    hot_tags, hot_frequencies = hot.value
    is_hot = np.isin(tags, hot_tags)
    frequencies = counts.copy()
    frequencies[is_hot] = hot_frequencies[np.searchsorted(hot_tags, tags[is_hot])]
    keys[is_hot] = tags[is_hot]

    levels = np.frexp(frequencies - 1)[1]
    keys += levels
    is_shared = levels > 0
    shared = pa.table(
        {
            "owner": owners[np.repeat(is_shared, counts)],
            "level": np.repeat(levels[is_shared], counts[is_shared]),
            "key": np.repeat(keys[is_shared], counts[is_shared]),
        }
    )
    shared_counts = shared.group_by(shared.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    return shared_counts.rename_columns({"count_all": "shingles"})


def build_blocking_keys(
    texts: DataFrame,
    sizes: DataFrame,
    similarity: Similarity,
    bucket_shingles: int = SHINGLES_PER_BUCKET,
) -> DataFrame:
    """Return (`owner`, `key`) rows such that any two similar texts share at least one key.

    `texts` has an integer `owner` id and its `text`. For each owner that needs keys, `sizes` has
    `n_shingles` and `copies`, the number of rows in `texts` that the owner represents.
    """
    totals = sizes.agg(
        F.sum("copies"), F.sum(col("copies") * col("n_shingles"))
    ).first()
    text_count, shingle_count = (total or 0 for total in totals)
    hot = texts.sparkSession.sparkContext.broadcast(
        _estimate_hot_tags(
            texts, similarity.width, text_count, bucket_shingles * HOT_FRACTION
        )
    )
    bucket_count = max(1, math.ceil(shingle_count / bucket_shingles))
    pack = partial(
        _pack_shingles_by_bucket,
        width=similarity.width,
        bucket_count=bucket_count,
        hot=hot,
    )
    shared_counts = (
        texts.mapInArrow(pack, PACKED_SHINGLES_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(
            lambda packed_rows: _count_shared_shingles(packed_rows, hot),
            SHARED_SHINGLES_SCHEMA,
        )
        .repartition("owner")
        .groupBy("owner", "level", "key")
        .agg(F.sum("shingles").alias("shingles"))
    )
    most_frequent_first = Window.partitionBy("owner").orderBy(
        desc("level"), desc("key")
    )
    cumulative_counts = shared_counts.withColumn(
        "from_here_on", F.sum("shingles").over(most_frequent_first)
    )
    in_prefix = col("from_here_on") >= similarity.least_overlap(col("n_shingles"))
    prefixes = join_on(
        cumulative_counts, sizes, ["owner"], "left_semi", condition=in_prefix
    )
    return prefixes.select("owner", "key").distinct()
