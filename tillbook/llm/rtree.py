"""An R-tree over count vectors for finding candidate pairs of similar sets.

Shingles are hashed into groups, and each set is represented by its vector of per-group counts.
Within a group, two sets share at most the smaller of their counts, so the sum of element-wise
minima is an upper bound on their overlap. The same sum over the upper corners of two bounding boxes
bounds every pair between them. See Zhang et al., "An Efficient Framework for Exact Set Similarity
Search Using Tree Structure Indexes" (ICDE 2017).
"""

from dataclasses import dataclass

import numpy as np

from tillbook.llm.arrays import sizes_to_parent_indices
from tillbook.llm.similarity import Similarity
from tillbook.llm.words import ShingleSets

FANOUT = 8
PAIRS_PER_BATCH = 4096


def build_count_vectors(shingle_sets: ShingleSets, groups: int) -> np.ndarray:
    """Count each set's shingles per hash group."""
    flat_indices = sizes_to_parent_indices(shingle_sets.sizes) * groups + (
        shingle_sets.hashes % groups
    ).view(np.int64)
    counts = np.bincount(flat_indices, minlength=len(shingle_sets.sizes) * groups)
    return counts.astype(np.int32).reshape(-1, groups)


@dataclass(frozen=True)
class _Level:
    """The bounding boxes of one tree level. The children of box i start at index i * FANOUT."""

    upper_corners: np.ndarray
    smallest_sizes: np.ndarray
    first_cells: np.ndarray
    last_cells: np.ndarray

    def __len__(self) -> int:
        return len(self.upper_corners)

    def parents(self) -> "_Level":
        starts = np.arange(0, len(self), FANOUT)
        return _Level(
            np.maximum.reduceat(self.upper_corners, starts),
            np.minimum.reduceat(self.smallest_sizes, starts),
            np.minimum.reduceat(self.first_cells, starts),
            np.maximum.reduceat(self.last_cells, starts),
        )

    def may_link(
        self, left: np.ndarray, right: np.ndarray, similarity: Similarity
    ) -> np.ndarray:
        max_overlaps = np.empty(len(left), np.int64)
        for start in range(0, len(left), PAIRS_PER_BATCH):
            batch = slice(start, start + PAIRS_PER_BATCH)
            minima = np.minimum(
                self.upper_corners[left[batch]], self.upper_corners[right[batch]]
            )
            max_overlaps[batch] = minima.sum(axis=1)
        return similarity.is_reached(
            max_overlaps, self.smallest_sizes[left] + self.smallest_sizes[right]
        )


def _bulk_load_order(
    points: np.ndarray, cells: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Sort rows by cell, then recursively along the widest dimension, to get tight bounding boxes."""
    widest_dim = np.ptp(points[rows], axis=0).argmax()
    rows = rows[np.lexsort((points[rows, widest_dim], cells[rows]))]
    if len(rows) <= FANOUT:
        return rows
    child_size = FANOUT
    while child_size * FANOUT < len(rows):
        child_size *= FANOUT
    children = np.split(rows, range(child_size, len(rows), child_size))
    return np.concatenate(
        [_bulk_load_order(points, cells, child) for child in children]
    )


class CountRTree:
    """A bulk-loaded R-tree of one or more points. Points in different cells are never paired."""

    def __init__(self, points: np.ndarray, cells: np.ndarray):
        self._rows = _bulk_load_order(points, cells, np.arange(len(points)))
        points = points[self._rows]
        cells = cells[self._rows]
        self._levels = [_Level(points, points.sum(axis=1), cells, cells)]
        while len(self._levels[-1]) > FANOUT:
            self._levels.append(self._levels[-1].parents())

    def surviving_pairs(self, similarity: Similarity) -> tuple[np.ndarray, np.ndarray]:
        """Self-join the tree and return the distinct candidate pairs that remain after pruning."""
        left = right = np.zeros(1, np.int32)
        left_child, right_child = np.divmod(
            np.arange(FANOUT**2, dtype=np.int32), FANOUT
        )
        for level in reversed(self._levels):
            left = (left[:, None] * FANOUT + left_child).ravel()
            right = (right[:, None] * FANOUT + right_child).ravel()
            is_valid = (left <= right) & (right < len(level))
            left, right = left[is_valid], right[is_valid]
            cells_overlap = level.first_cells[right] <= level.last_cells[left]
            left = left[cells_overlap]
            right = right[cells_overlap]
            is_candidate = level.may_link(left, right, similarity)
            left = left[is_candidate]
            right = right[is_candidate]
        return self._rows[left[left < right]], self._rows[right[left < right]]
