"""NumPy and Arrow helpers for vectorized operations on variable-length values.

Values are concatenated into one flat array. Their *offsets* hold the start index of each value,
followed by the end index of the last.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text is processed in slices of about this size, which keeps the working arrays small.
SLICE_BYTES = 1 << 21

# Each task buffers and pre-aggregates about this many bytes of counts before returning them to Spark.
AGGREGATION_BUFFER_BYTES = 1 << 24


def mixed(values: np.ndarray) -> np.ndarray:
    """Hash each 64-bit value with the SplitMix64 finalizer, which is bijective."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the parent value for each element of the flat array."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive rows that are equal in every column."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of about `SLICE_BYTES` each, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    for start, end in pairwise(
        find_run_offsets(np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES)
    ):
        yield slice(int(start), int(end))


def concat_text_bytes(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the newline-terminated texts as one byte array, with offsets. Nulls count as empty."""
    parts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    data = np.frombuffer(b"\n".join([*parts, b""]), np.uint8)
    return data, sizes_to_offsets(np.array([len(part) + 1 for part in parts], np.int64))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def preaggregate_counts(
    batches: Iterable[pa.RecordBatch], most_bytes: int = AGGREGATION_BUFFER_BYTES
) -> Iterator[pa.RecordBatch]:
    """Sum `count` grouped by all other columns, buffering about `most_bytes` of rows at a time."""

    def sum_counts(record_batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(record_batches)
        groups = table.group_by(
            table.drop_columns("count").column_names, use_threads=False
        )
        totals = groups.aggregate([("count", "sum")])
        return totals.rename_columns({"count_sum": "count"}).to_batches()

    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= most_bytes:
            yield from sum_counts(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield from sum_counts(buffer)
