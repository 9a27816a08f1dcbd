"""Jaccard similarity checks on word shingle sets, using integer arithmetic."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit

from tillbook.llm.arrays import (
    mixed,
    sizes_to_parent_indices,
    concat_ranges,
    find_run_offsets,
)
from tillbook.llm.words import ShingleSets

# Bitsets are intersected in batches of about this many 64-bit words.
BATCH_WORDS = 1 << 19


@dataclass(frozen=True)
class Similarity:
    """A minimum Jaccard similarity `threshold` over shingles of `width` words."""

    width: int
    threshold: float

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word or more, and a threshold above 0 and up to 1"
            )

    @property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum overlap a set needs to match: ceil(threshold * size)."""
        numerator, denominator = self._ratio
        dividend = size.cast("bigint") * numerator + denominator - 1
        return call_function("div", dividend, lit(denominator))

    def is_reached(self, overlap: np.ndarray, summed_sizes: np.ndarray) -> np.ndarray:
        """Return whether each pair's Jaccard similarity (overlap / union) meets the threshold."""
        numerator, denominator = self._ratio
        return overlap * denominator >= (summed_sizes - overlap) * numerator


def _build_shingle_bitsets(shingle_sets: ShingleSets, cells: np.ndarray) -> np.ndarray:
    """Build one bitset per set, with a bit for each shingle shared by multiple sets in its cell."""
    rows = sizes_to_parent_indices(shingle_sets.sizes)
    shingle_keys = shingle_sets.hashes ^ mixed(cells.astype(np.uint64))[rows]
    order = np.argsort(shingle_keys)
    offsets = find_run_offsets(shingle_keys[order])
    starts, counts = offsets[:-1], np.diff(offsets)
    starts = starts[counts > 1]
    counts = counts[counts > 1]
    shingle_cells = cells[rows[order[starts]]]
    columns = np.empty(len(starts), np.int64)
    columns[np.argsort(shingle_cells)] = concat_ranges(0, np.bincount(shingle_cells))
    words_per_row = columns.max(initial=0) // 64 + 1
    rows = rows[order[concat_ranges(starts, counts)]]
    columns = np.repeat(columns, counts)
    bitsets = np.zeros(len(cells) * words_per_row, np.uint64)
    np.add.at(
        bitsets,
        rows * words_per_row + (columns >> 6),
        1 << (columns & 63).view(np.uint64),
    )
    return bitsets.reshape(len(cells), words_per_row)


def count_exact_overlaps(
    shingle_sets: ShingleSets, cells: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each pair. Both sets of a pair must be in the same cell."""
    bitsets = _build_shingle_bitsets(shingle_sets, cells)
    overlaps = np.empty(len(left), np.int64)
    batch_size = max(1, BATCH_WORDS // bitsets.shape[1])
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        overlaps[batch] = np.bitwise_count(
            bitsets[left[batch]] & bitsets[right[batch]]
        ).sum(axis=1)
    return overlaps
