"""Find passages that are duplicated verbatim across documents, at any offset.

Each fixed-length sliding window of words is treated like a paragraph whose signature is a single
MinHash value, its *anchor*. Identical windows have identical anchors, so there are no false
negatives. Consecutive windows usually share an anchor, and each such *run* is shuffled as one row.
Only runs that collide with a different run are then compared window by window. See Schleimer et
al., "Winnowing: Local Algorithms for Document Fingerprinting" (SIGMOD 2003).

Each step finds the first document (lowest `doc_id`) per key. This is partially aggregated before
the shuffle, so even a passage that occurs in a third of all documents does not become a hot key.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    count,
    size,
)

from tillbook.llm.arrays import (
    mixed,
    sizes_to_parent_indices,
    concat_ranges,
    find_run_offsets,
    iter_text_slices,
)
from tillbook.llm.words import WordBatch
from tillbook.llm.workspace import keeps_only_its_result, stored

# Anchor shingle width as a fraction of the window length. Shorter shingles cause more chance
# collisions, and longer ones produce shorter runs.
ANCHOR_FRACTION = 1 / 3


def _sliding_minimum(values: np.ndarray, length: int) -> np.ndarray:
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _is_in_hash_list(
    hashes: np.ndarray, texts: np.ndarray, hash_lists: pa.Array
) -> np.ndarray:
    """Return a mask of the hashes that appear in their own text's hash list."""
    parent_indices = sizes_to_parent_indices(
        pc.list_value_length(hash_lists).fill_null(0).to_numpy()
    )
    lookup_keys = hash_lists.flatten().to_numpy() + parent_indices
    return pc.is_in(hashes + texts, pa.array(lookup_keys)).to_numpy(
        zero_copy_only=False
    )


class WordWindows:
    """All sliding windows of `length` words in a batch of texts, grouped into runs by anchor."""

    def __init__(self, words: WordBatch, length: int):
        window_counts = np.maximum(words.counts - length + 1, 0)
        self.texts = sizes_to_parent_indices(window_counts)
        self.firsts = concat_ranges(words.bounds[:-1], window_counts)
        self.hashes = words.sequence_hashes(self.firsts, length).view(np.int64)
        width = max(1, int(length * ANCHOR_FRACTION))
        shingles = words.sequence_hashes(
            np.arange(len(words.hashes) - width + 1), width
        )
        self.anchors = _sliding_minimum(shingles.view(np.int64), length - width + 1)[
            self.firsts
        ]
        run_offsets = find_run_offsets(self.anchors, self.texts)
        self.run_starts = run_offsets[:-1]
        self._run_sizes = np.diff(run_offsets)
        self.run_hashes = np.add.reduceat(
            mixed(self.hashes.view(np.uint64)), self.run_starts
        ).view(np.int64)

    def in_runs(self, run_lists: pa.Array) -> np.ndarray:
        """Return a mask of the windows whose run appears in their text's list of run hashes."""
        is_listed = _is_in_hash_list(
            self.run_hashes, self.texts[self.run_starts], run_lists
        )
        return np.repeat(is_listed, self._run_sizes)

    def repeated(self, own_runs: pa.Array, own_windows: pa.Array) -> np.ndarray:
        """Return the starting word index of each window that also occurs in an earlier document."""
        candidates = np.flatnonzero(~self.in_runs(own_runs))
        is_first_occurrence = _is_in_hash_list(
            self.hashes[candidates], self.texts[candidates], own_windows
        )
        return self.firsts[candidates[~is_first_occurrence]]


def _extract_window_runs(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in iter_text_slices(batch["text"]):
            windows = WordWindows(WordBatch(batch["text"][rows]), length)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows].take(
                        windows.texts[windows.run_starts]
                    ),
                    "anchor": windows.anchors[windows.run_starts],
                    "run": windows.run_hashes,
                }
            )


def _extract_candidate_windows(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in iter_text_slices(batch["text"]):
            windows = WordWindows(WordBatch(batch["text"][rows]), length)
            is_candidate = windows.in_runs(batch["contested_runs"][rows])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows].take(windows.texts[is_candidate]),
                    "anchor": windows.anchors[is_candidate].astype(np.int32),
                    "window": windows.hashes[is_candidate],
                }
            )


@keeps_only_its_result
def first_occurrences(texts: DataFrame, length: int) -> DataFrame:
    """Return the hashes of the runs and windows that first occur in each `doc_id`.

    `own_runs` lists whole runs, and `own_windows` lists additional individual windows.
    `WordWindows.repeated` converts the two lists into the positions of duplicate windows. The size
    of each list is bounded by the length of its document.
    """
    texts = texts.select("doc_id", "text")
    runs = texts.mapInArrow(
        partial(_extract_window_runs, length=length),
        "doc_id long, anchor long, run long",
    )
    first_runs = stored(
        runs.groupBy("anchor", "run").agg(F.min("doc_id").alias("doc_id"))
    )
    non_colliding_runs = (
        first_runs.groupBy("anchor")
        .agg(
            count("*").alias("runs"),
            F.min("run").alias("run"),
            F.min("doc_id").alias("doc_id"),
        )
        .filter(col("runs") == 1)
        .groupBy("doc_id")
        .agg(collect_list("run").alias("own_runs"))
    )
    colliding_runs = array_except("first_runs", coalesce("own_runs", array()))
    runs_by_doc = stored(
        first_runs.groupBy("doc_id")
        .agg(collect_list("run").alias("first_runs"))
        .join(non_colliding_runs, "doc_id", "left")
        .select("doc_id", "own_runs", colliding_runs.alias("contested_runs"))
    )
    candidate_docs = texts.join(
        runs_by_doc.filter(size("contested_runs") > 0).drop("own_runs"), "doc_id"
    )
    own_windows = (
        candidate_docs.mapInArrow(
            partial(_extract_candidate_windows, length=length),
            "doc_id long, anchor int, window long",
        )
        .groupBy("anchor", "window")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .agg(collect_list("window").alias("own_windows"))
    )
    return runs_by_doc.select("doc_id", "own_runs").join(own_windows, "doc_id", "left")
