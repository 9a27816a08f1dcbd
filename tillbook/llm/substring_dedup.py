"""Remove duplicate paragraphs and passages from documents, keeping the first occurrence.

Near-duplicate paragraphs are detected with MinHash LSH banding (`paragraphs`). A passage quoted
inside otherwise different paragraphs does not make them similar, so such passages are detected
with sliding windows (`passages`).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, struct, xxhash64

from tillbook.llm.arrays import (
    to_list_array,
    sizes_to_parent_indices,
    concat_ranges,
    find_run_offsets,
    iter_text_slices,
)
from tillbook.llm.expressions import expand_struct
from tillbook.llm.linking import BLOCK_ROWS
from tillbook.llm.paragraphs import repeated_paragraphs
from tillbook.llm.passages import WordWindows, first_occurrences
from tillbook.llm.similarity import Similarity
from tillbook.llm.words import WordBatch

REMOVED_SPAN_TYPE = (
    "struct<start: bigint, end: bigint, found_by: string, kept_in: bigint>"
)
REWRITE_SCHEMA = (
    f"text string, n_removed_words bigint, removed array<{REMOVED_SPAN_TYPE}>"
)

# Sentinel labels for words outside any duplicate paragraph: kept, or in a duplicate passage.
STAYS, IN_PASSAGE = -2, -1


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """Remove the spans, collapsing the whitespace around each to a single space or newline."""
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    segments = [
        text[start:end] for start, end in zip(boundaries[0::2], boundaries[1::2])
    ]
    parts = [segments[0]]
    for segment in segments[1:]:
        before = parts[-1].rstrip()
        after = segment.lstrip()
        whitespace = parts[-1][len(before) :] + segment[: len(segment) - len(after)]
        separator = b"\n" if b"\n" in whitespace else b" "
        parts[-1:] = [before, separator if before and after else b"", after]
    return b"".join(parts)


def _label_removal_causes(
    words: WordBatch, dedup_info: pa.StructArray, window_words: int
) -> np.ndarray:
    """Label each word with its duplicate paragraph's index, or else `IN_PASSAGE` or `STAYS`."""
    has_doc_id, own_runs, own_windows, paragraphs = dedup_info.flatten()
    windows = WordWindows(words, window_words).repeated(own_runs, own_windows)
    windows = windows[has_doc_id.to_numpy(zero_copy_only=False)[words.text_of(windows)]]
    num_bins = len(words.starts) + 1
    start_counts, end_counts = (
        np.bincount(indices, minlength=num_bins)
        for indices in (windows, windows + window_words)
    )
    causes = np.where(np.cumsum(start_counts - end_counts)[:-1] > 0, IN_PASSAGE, STAYS)

    offsets = np.repeat(
        words.byte_bounds[:-1], paragraphs.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = (
        np.searchsorted(
            words.starts, offsets + paragraphs.flatten().field(field_name).to_numpy()
        )
        for field_name in ("start", "end")
    )
    causes[concat_ranges(starts, ends - starts)] = sizes_to_parent_indices(
        ends - starts
    )
    return causes


class _WordRuns:
    """Runs of consecutive words that share a text and a label, filtered by a boolean mask."""

    def __init__(self, words: WordBatch, labels: np.ndarray, mask: np.ndarray):
        run_offsets = np.union1d(find_run_offsets(labels), words.bounds)
        is_selected = mask[run_offsets[:-1]]
        self.firsts = run_offsets[:-1][is_selected]
        self.sizes = np.diff(run_offsets)[is_selected]
        self.texts = words.text_of(self.firsts)
        self.bounds = np.searchsorted(self.texts, np.arange(len(words.bounds)))
        self.starts = words.starts[self.firsts] - words.byte_bounds[self.texts]
        self.ends = (
            words.ends[self.firsts + self.sizes - 1] - words.byte_bounds[self.texts]
        )


def _describe_removed_spans(
    words: WordBatch, causes: np.ndarray, dedup_info: pa.StructArray
) -> pa.Array:
    """Return each text's removed spans: one per paragraph, and one per passage between them."""
    removed_runs = _WordRuns(words, causes, causes != STAYS)
    run_causes = causes[removed_runs.firsts]
    kept_doc_ids = dedup_info.flatten()[-1].flatten().field("kept_in")
    fields = {
        "start": removed_runs.starts,
        "end": removed_runs.ends,
        "found_by": pa.array(
            np.where(run_causes == IN_PASSAGE, "windows", "banding"), pa.string()
        ),
        "kept_in": kept_doc_ids.take(
            pa.array(run_causes, mask=run_causes == IN_PASSAGE)
        ),
    }
    return to_list_array(
        pa.StructArray.from_arrays(fields.values(), list(fields)), removed_runs.bounds
    )


def _rewrite_texts(
    texts: pa.Array, dedup_info: pa.StructArray, window_words: int, min_words: int
) -> pa.Array:
    words = WordBatch(texts)
    causes = _label_removal_causes(words, dedup_info, window_words)
    duplicate_runs = _WordRuns(words, causes != STAYS, causes != STAYS)
    is_short = duplicate_runs.sizes < min_words
    causes[
        concat_ranges(duplicate_runs.firsts[is_short], duplicate_runs.sizes[is_short])
    ] = STAYS
    removed_runs = _WordRuns(words, causes != STAYS, causes != STAYS)

    rewritten = texts.cast(pa.large_binary()).to_pylist()
    spans = list(zip(removed_runs.starts.tolist(), removed_runs.ends.tolist()))
    for text_index in np.unique(removed_runs.texts):
        text_spans = spans[
            removed_runs.bounds[text_index] : removed_runs.bounds[text_index + 1]
        ]
        rewritten[text_index] = _remove_spans(rewritten[text_index], text_spans)
    return pa.StructArray.from_arrays(
        [
            pa.array(rewritten, pa.binary()).view(pa.string()),
            np.bincount(removed_runs.texts, removed_runs.sizes, len(texts)).astype(
                np.int64
            ),
            _describe_removed_spans(words, causes, dedup_info),
        ],
        ["text", "n_removed_words", "removed"],
    )


def deduplicate_substrings(
    docs: DataFrame,
    *,
    min_words: int = 50,
    window_words: int = 50,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.998,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return all rows of `docs`, removing duplicate spans of at least `min_words` words from `text`.

    A paragraph of any length is a duplicate unless it is the first in its cluster, ordered by id
    and then position. Clusters are connected components of paragraphs with a Jaccard similarity of
    at least `threshold`. `recall` is the probability of detecting a pair exactly at the threshold;
    it is higher for more similar pairs. A word is also a duplicate if it is in a window of
    `window_words` words that occurs in a document with a smaller id. Adjacent duplicate words form
    one span, so a series of short duplicate paragraphs is removed, while a common greeting between
    unique paragraphs is kept.

    Adds `n_removed_words` and `removed`. Each entry of `removed` has the span's `start` and `end`
    as UTF-8 byte offsets into the original text, `found_by` (`banding` for paragraphs, `windows` if
    only the sliding windows detected it) and, for paragraphs, `kept_in`, the document that retains
    the cluster's first occurrence. Existing columns with these names are overwritten; other columns
    are preserved.

    Null, empty and short texts are unchanged, and long texts are never truncated. Rows with a null
    id are excluded from matching and returned unchanged. Duplicate rows all get the result a single
    copy would. Different texts with the same id are treated as parts of one document. Empty input
    produces empty output.
    """
    if window_words < 1:
        raise ValueError("a window needs a word or more")
    keyed_docs = docs.select(
        col("doc_id").cast("bigint"),
        xxhash64("text").alias("version"),
        struct("*").alias("row"),
    )
    texts = keyed_docs.filter(col("doc_id").isNotNull()).select(
        "doc_id", "version", "row.text"
    )
    similarity = Similarity(shingle_words, threshold)
    versioned_span = struct("version", struct("start", "end", "kept_in").alias("span"))
    paragraphs = repeated_paragraphs(texts, similarity, recall, block_rows)
    paragraphs = paragraphs.groupBy("doc_id").agg(
        collect_list(versioned_span).alias("cuts")
    )
    dedup_info = struct(
        col("doc_id").isNotNull().alias("is_named"),
        "own_runs",
        "own_windows",
        F.filter("cuts", lambda x: x.version == col("version"))["span"].alias(
            "paragraphs"
        ),
    )

    @arrow_udf(REWRITE_SCHEMA)
    def rewrite(batch: pa.Array, batch_dedup_info: pa.Array) -> pa.Array:
        chunks = (
            (batch[row_slice], batch_dedup_info[row_slice])
            for row_slice in iter_text_slices(batch)
        )
        return pa.concat_arrays(
            [_rewrite_texts(*chunk, window_words, min_words) for chunk in chunks]
        )

    annotated_docs = (
        keyed_docs.join(first_occurrences(texts, window_words), "doc_id", "left")
        .join(paragraphs, "doc_id", "left")
        .select("row", dedup_info.alias("verdicts"))
    )
    rewritten = expand_struct(annotated_docs, rewrite(col("row.text"), col("verdicts")))
    row = col("row")
    for name in ("text", "n_removed_words", "removed"):
        row = row.withField(name, col(name))
    return rewritten.select(row.alias("row")).select("row.*")
