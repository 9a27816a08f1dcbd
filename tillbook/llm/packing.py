"""Pack token ids into fixed-length sequences using best-fit decreasing bin packing.

A document is split only if it exceeds the sequence length, and no tokens are dropped. See Ding et
al., "Fewer Truncations Improve Language Modeling" (ICML 2024). Segments are hash-partitioned into
shards of bounded size that are packed independently, so the result is deterministic across retries.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    xxhash64,
)

from tillbook.functions.columns import fill_null
from tillbook.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    sizes_to_parent_indices,
    concat_ranges,
    find_run_offsets,
)
from tillbook.llm.vocabulary import Vocabulary, encoded_batches

SHARD_TOKENS = 1 << 24
ROWS_PER_BATCH = 512

SEGMENTS_SCHEMA = "doc_id bigint, part int, ids binary"
SEQUENCES_SCHEMA = (
    "shard int, sequence int, n_tokens int, input_ids binary, position_ids binary, "
    "cu_seqlens array<int>, doc_ids array<bigint>, parts array<int>"
)


class CapacityTree:
    """Segment tree that indexes open sequences by remaining capacity for best-fit lookups.

    There is one leaf per capacity value. Each node stores the maximum capacity of any sequence in
    its subtree, so a lookup takes O(log(length)) time regardless of how many sequences are open.
    """

    def __init__(self, length: int):
        self._leaves = 1 << length.bit_length()
        self._greatest = [0] * (2 * self._leaves)
        self._sequences: dict[int, list[int]] = {}

    def _set_leaf(self, capacity: int, value: int) -> None:
        max_capacities = self._greatest
        node = self._leaves + capacity
        while node and max_capacities[node] != value:
            max_capacities[node] = value
            value = max(value, max_capacities[node ^ 1])
            node = node >> 1

    def add(self, sequence: int, capacity: int) -> None:
        self._sequences.setdefault(capacity, []).append(sequence)
        self._set_leaf(capacity, capacity)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best fit for `size` as `(sequence, capacity)`, or return None if nothing fits."""
        if self._greatest[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._greatest[2 * node] < size)
        capacity = node - self._leaves
        sequence = self._sequences[capacity].pop()
        if not self._sequences[capacity]:
            self._set_leaf(capacity, 0)
        return sequence, capacity


def assign_best_fit(sizes: Sequence[int], length: int) -> list[int]:
    """Return the sequence index of each segment, assigned by best fit in input order."""
    tree = CapacityTree(length)
    num_sequences = 0
    assignments = []
    for size in sizes:
        sequence, capacity = tree.take_tightest(size) or (num_sequences, length)
        num_sequences = max(num_sequences, sequence + 1)
        if capacity > size:
            tree.add(sequence, capacity - size)
        assignments.append(sequence)
    return assignments


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], length: int, separator: int, dtype: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Append the separator to each document and split it into segments of up to `length` tokens."""
    for input_batch in batches:
        for start in range(0, len(input_batch), ROWS_PER_BATCH):
            batch = input_batch.slice(start, ROWS_PER_BATCH)
            flat_ids = batch["token_ids"].flatten()
            ends = sizes_to_offsets(
                batch["token_ids"].value_lengths().fill_null(0).to_numpy()
            )[1:]
            null_indices = np.flatnonzero(
                flat_ids.is_null().to_numpy(zero_copy_only=False)
            )
            ends -= np.searchsorted(null_indices, ends)
            ids = np.insert(flat_ids.drop_null().to_numpy(), ends, separator)
            if ids.min() < np.iinfo(dtype).min or ids.max() > np.iinfo(dtype).max:
                raise ValueError(
                    f"ids from {ids.min()} to {ids.max()} don't fit {dtype}"
                )
            doc_sizes = np.diff(ends, prepend=0) + 1
            segment_counts = -(-doc_sizes // length)
            doc_indices = sizes_to_parent_indices(segment_counts)
            parts = concat_ranges(0, segment_counts)
            offsets = sizes_to_offsets(
                np.minimum(doc_sizes[doc_indices] - parts * length, length)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "part": parts.astype(np.int32),
                    "ids": _to_binary_array(ids.astype(dtype), offsets),
                }
            )


def _pack_shard(shard: pa.Table, length: int, pad_id: int, dtype: np.dtype) -> pa.Table:
    sort_keys = [
        ("size", "descending"),
        *((k, "ascending") for k in ("doc_id", "part", "ids")),
    ]
    shard = shard.sort_by(sort_keys)
    assignments = np.array(assign_best_fit(shard["size"].to_pylist(), length))
    order = np.argsort(assignments, kind="stable")
    shard = shard.take(order)
    offsets = find_run_offsets(assignments[order])
    num_sequences = len(offsets) - 1

    ids = np.full((num_sequences, length), pad_id, dtype)
    positions = np.zeros((num_sequences, length), dtype)
    segments = shard["ids"].to_pylist()
    position_range = np.arange(length)
    cu_seqlens = []
    for sequence, (start, end) in enumerate(pairwise(offsets.tolist())):
        boundaries = [0]
        for segment in segments[start:end]:
            tokens = np.frombuffer(segment, dtype)
            span = slice(boundaries[-1], boundaries[-1] + len(tokens))
            ids[sequence, span], positions[sequence, span] = (
                tokens,
                position_range[: len(tokens)],
            )
            boundaries.append(span.stop)
        cu_seqlens.append(boundaries)
    row_offsets = np.arange(num_sequences + 1) * length
    return pa.table(
        {
            "shard": pa.repeat(shard["shard"][0], num_sequences),
            "sequence": np.arange(num_sequences, dtype=np.int32),
            "n_tokens": pa.array(
                [boundaries[-1] for boundaries in cu_seqlens], pa.int32()
            ),
            "input_ids": _to_binary_array(ids.ravel(), row_offsets),
            "position_ids": _to_binary_array(positions.ravel(), row_offsets),
            "cu_seqlens": pa.array(cu_seqlens, pa.list_(pa.int32())),
            "doc_ids": to_list_array(shard["doc_id"].combine_chunks(), offsets),
            "parts": to_list_array(shard["part"].combine_chunks(), offsets),
        }
    )


def _pack_documents(
    docs: DataFrame,
    max_tokens: Column,
    encode: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    separator: int,
    length: int,
    dtype: np.dtype,
    shard_tokens: int,
) -> DataFrame:
    """Pack documents, deriving the shard count from the per-document upper bound `max_tokens`."""
    if not 0 < length <= np.iinfo(dtype).max + 1:
        raise ValueError(f"positions in sequences of {length} tokens don't fit {dtype}")
    (total_tokens,) = docs.agg(F.sum(greatest(max_tokens, lit(0)) + 1)).first()
    num_shards = max(1, math.ceil((total_tokens or 0) / shard_tokens))
    return (
        docs.withColumn("doc_id", col("doc_id").cast("bigint"))
        .mapInArrow(
            lambda batches: _split_into_segments(
                encode(batches), length, separator, dtype
            ),
            SEGMENTS_SCHEMA,
        )
        .withColumn(
            "shard",
            pmod(xxhash64("doc_id", "part", "ids"), lit(num_shards)).cast("int"),
        )
        .withColumn("size", (F.length("ids") / dtype.itemsize).cast("int"))
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _pack_shard(shard, length, separator, dtype), SEQUENCES_SCHEMA
        )
    )


def pack_sequences(
    encoded_docs: DataFrame,
    end_of_document: int,
    *,
    length: int = 2048,
    dtype: str = "<u2",
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Pack the `token_ids` of all documents, each followed by `end_of_document`.

    Returns one row per sequence, keyed by `shard` and `sequence`:

    - `input_ids` and `position_ids` each hold the raw bytes of `length` values of type `dtype`.
      Positions restart at 0 in each segment. After `n_tokens`, the sequence is padded with the
      separator at position 0.
    - `cu_seqlens` holds 0 followed by each segment's end offset, as attention kernels expect.
    - `doc_ids` and `parts` give the source document and part number of each segment.

    A null or empty list yields only the separator, and null token ids are skipped. Segments of
    equal size are ordered by document id and part. Every row is packed, including duplicates and
    rows with a null `doc_id`. Other columns are ignored. A token id that doesn't fit `dtype` raises
    an error. Empty input produces no sequences.
    """
    docs = encoded_docs.select("doc_id", "token_ids")
    token_count = F.size("token_ids")
    return _pack_documents(
        docs, token_count, iter, end_of_document, length, np.dtype(dtype), shard_tokens
    )


def pack_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    length: int = 2048,
    dtype: str = "<u2",
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Encode each full `text` and pack it as in `pack_sequences`. Null text is treated as empty.

    A text never has more tokens than bytes, so the shard count is derived from byte lengths to
    avoid encoding twice.
    """
    texts = docs.select("doc_id", make_valid_utf8(fill_null("text", "")).alias("text"))
    encode = partial(encoded_batches, vocabulary=vocabulary)
    separator = vocabulary.end_of_document
    byte_count = octet_length("text")
    return _pack_documents(
        texts, byte_count, encode, separator, length, np.dtype(dtype), shard_tokens
    )


def write_sequences(sequences: DataFrame, path: str) -> DataFrame:
    """Write packed sequences to a new Parquet directory and return a DataFrame that reads it.

    Spark's output committer commits each task's file exactly once, even if the task is retried.
    """
    options = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}
    sequences.write.options(**options).parquet(path)
    return sequences.sparkSession.read.schema(SEQUENCES_SCHEMA).parquet(path)


def to_batch_matrix(rows: Sequence[bytes], dtype: str = "<u2") -> np.ndarray:
    """Decode `input_ids` or `position_ids` values and stack them into a training batch."""
    return np.stack([np.frombuffer(row, dtype) for row in rows])
