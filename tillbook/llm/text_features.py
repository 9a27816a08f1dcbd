"""Document-level surface features that apply to any whitespace-delimited language."""

import string

import numpy as np
import pyarrow as pa

from tillbook.llm.arrays import (
    sizes_to_parent_indices,
    find_run_offsets,
    iter_text_slices,
)
from tillbook.llm.words import WordBatch

BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "symbols": b"#*$%&|<>{}[]=_~^\\/@+",
    "non_ascii": bytes(range(128, 256)),
    "blanks": string.whitespace.encode(),
}
SENTENCE_ENDS = b".!?"
SHORT_WORD_BYTES = 3
SHINGLE_WIDTHS = (1, 2, 3, 8)

FEATURES = (
    "words",
    "word_length",
    "longest_word",
    "short_words",
    "commonest_word",
    "sentence_ends",
    "commas",
    "line_length",
    "finished_lines",
    "distinct_lines",
    *(f"distinct_{width}_grams" for width in SHINGLE_WIDTHS),
    *BYTE_CLASSES,
)


def _ratio(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    return count / np.maximum(total, 1)


def _greatest(
    values: np.ndarray, group_indices: np.ndarray, num_groups: int
) -> np.ndarray:
    group_max = np.zeros(num_groups, np.int64)
    np.maximum.at(group_max, group_indices, values)
    return group_max


def _byte_features(words: WordBatch) -> dict[str, np.ndarray]:
    texts = np.split(words.data, words.byte_bounds[1:-1])
    byte_counts = np.array([np.bincount(text[:-1], minlength=256) for text in texts])

    def count_bytes(byte_values: bytes) -> np.ndarray:
        return byte_counts[:, list(byte_values)].sum(axis=1)

    text_sizes = byte_counts.sum(axis=1)
    return {
        name: _ratio(count_bytes(byte_values), text_sizes)
        for name, byte_values in BYTE_CLASSES.items()
    } | {
        "sentence_ends": _ratio(count_bytes(SENTENCE_ENDS), words.counts),
        "commas": _ratio(count_bytes(b","), words.counts),
    }


def _word_features(words: WordBatch) -> dict[str, np.ndarray]:
    counts = words.counts
    text_indices = sizes_to_parent_indices(words.counts)
    lengths = words.ends - words.starts
    sorted_hashes = np.concatenate(
        [np.sort(hashes) for hashes in np.split(words.hashes, words.bounds[1:-1])]
    )
    run_offsets = find_run_offsets(sorted_hashes, text_indices)
    is_short = lengths <= SHORT_WORD_BYTES
    features = {
        "words": counts,
        "word_length": _ratio(np.bincount(text_indices, lengths, len(counts)), counts),
        "longest_word": _greatest(lengths, text_indices, len(counts)),
        "short_words": _ratio(np.bincount(text_indices, is_short, len(counts)), counts),
        "commonest_word": _ratio(
            _greatest(
                np.diff(run_offsets), text_indices[run_offsets[:-1]], len(counts)
            ),
            counts,
        ),
    }
    for width in SHINGLE_WIDTHS:
        distinct_counts = words.shingle_sets(width).sizes
        features[f"distinct_{width}_grams"] = _ratio(
            distinct_counts, counts - width + 1
        )
    return features


def _line_features(words: WordBatch) -> dict[str, np.ndarray]:
    line_starts, line_lengths = words.lines()
    text_indices = words.text_of(line_starts)
    num_texts = len(words.counts)
    line_counts = np.bincount(text_indices, minlength=num_texts)
    ends_sentence = np.isin(
        words.data[words.ends[line_starts + line_lengths - 1] - 1], list(SENTENCE_ENDS)
    )
    line_keys = words.sequence_hashes(line_starts, line_lengths) + text_indices.view(
        np.uint64
    )
    distinct_line_text_indices = text_indices[
        np.unique(line_keys, return_index=True)[1]
    ]
    return {
        "line_length": _ratio(words.counts, line_counts),
        "finished_lines": _ratio(
            np.bincount(text_indices, ends_sentence, num_texts), line_counts
        ),
        "distinct_lines": _ratio(
            np.bincount(distinct_line_text_indices, minlength=num_texts), line_counts
        ),
    }


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row of `FEATURES` per text. Null and empty texts get all zeros."""
    matrix = np.empty((len(texts), len(FEATURES)), np.float32)
    for row_slice in iter_text_slices(texts):
        words = WordBatch(texts[row_slice])
        features = _byte_features(words) | _word_features(words) | _line_features(words)
        matrix[row_slice] = np.column_stack([features[name] for name in FEATURES])
    return matrix
