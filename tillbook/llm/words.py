"""Compute 64-bit hashes of the words and word shingles in a batch of texts.

Words are delimited by ASCII whitespace, and A-Z is lowercased before hashing.
"""

from dataclasses import dataclass
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillbook.llm.arrays import (
    sizes_to_offsets,
    concat_text_bytes,
    mixed,
    sizes_to_parent_indices,
    concat_ranges,
    find_run_offsets,
)

# Base of the polynomial rolling hash of word sequences. It is odd, so it is invertible mod 2^64.
HASH_BASE = 0x9E3779B97F4A7C15
INVERSE_HASH_BASE = pow(HASH_BASE, -1, 1 << 64)

DIGEST_BYTES = 16


@dataclass(frozen=True)
class ShingleSets:
    """Sets of shingle hashes, each sorted."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def digests(self) -> pa.Array:
        """Return a collision-resistant digest of each set, for testing set equality."""
        spans = pairwise(self.bounds.tolist())
        digests = (
            blake2b(self.hashes[start:end], digest_size=DIGEST_BYTES).digest()
            for start, end in spans
        )
        return pa.array(list(digests), pa.binary())


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each word from its 8-byte chunks and their positions within the word."""
    lowercased = np.zeros(len(data) + 8, np.uint8)
    lowercased[: len(data)] = data | ((data - ord("A") < 26).view(np.uint8) * 32)
    unaligned_view = np.ndarray(len(data), "<u8", lowercased, strides=(1,))
    chunk_counts = (ends - starts + 7) >> 3
    chunk_positions = concat_ranges(0, chunk_counts)
    chunk_offsets = sizes_to_offsets(chunk_counts)
    chunks = unaligned_view[np.repeat(starts, chunk_counts) + 8 * chunk_positions]
    excess_bits = (((starts - ends) & 7) << 3).view(np.uint64)
    chunks[chunk_offsets[1:] - 1] &= ~np.uint64(0) >> excess_bits
    chunk_hashes = mixed(
        chunks + (chunk_positions + 1).view(np.uint64) * np.uint64(HASH_BASE)
    )
    return np.add.reduceat(chunk_hashes, chunk_offsets[:-1]) + excess_bits


class WordBatch:
    """The words in a batch of texts, indexed consecutively across the whole batch."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.data, self.byte_bounds = concat_text_bytes(texts)
        is_word_byte = (self.data != ord(" ")) & (
            self.data - ord("\t") > ord("\r") - ord("\t")
        )
        word_boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.starts = word_boundaries[0::2].copy()
        self.ends = word_boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.hashes = _hash_words(self.data, self.starts, self.ends)
        self._sums = np.zeros(len(self.hashes) + 1, np.uint64)
        np.cumsum(
            self.hashes * _powers(HASH_BASE, len(self.hashes)), out=self._sums[1:]
        )
        self._inverse_powers = _powers(INVERSE_HASH_BASE, len(self.hashes))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each of the given words."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and the word count of each non-blank line."""
        line_ends = np.searchsorted(self.starts, np.flatnonzero(self.data == ord("\n")))
        line_offsets = np.unique(np.append(line_ends, 0))
        return line_offsets[:-1], np.diff(line_offsets)

    def sequence_hashes(
        self, start_indices: np.ndarray, counts: np.ndarray | int
    ) -> np.ndarray:
        """Return the hashes of the sequences of `counts` words beginning at `start_indices`."""
        sums = self._sums[start_indices + counts] - self._sums[start_indices]
        return mixed(sums * self._inverse_powers[start_indices])

    def shingle_sets(
        self, width: int, segments: tuple[np.ndarray, np.ndarray] | None = None
    ) -> ShingleSets:
        """Return the distinct shingles of each text, or of each segment (first word index, length).

        A sequence with fewer than `width` words is treated as a single shingle.
        """
        start_indices, counts = segments or (self.bounds[:-1], self.counts)
        widths = np.minimum(counts, width)
        shingle_counts = np.where(counts > 0, counts - widths + 1, 0)
        hashes = self.sequence_hashes(
            concat_ranges(start_indices, shingle_counts),
            np.repeat(widths, shingle_counts),
        )
        offsets = sizes_to_offsets(shingle_counts)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        distinct_indices = find_run_offsets(
            hashes, sizes_to_parent_indices(shingle_counts)
        )[:-1]
        return ShingleSets(
            hashes[distinct_indices], np.searchsorted(distinct_indices, offsets)
        )
