"""Compute word counts and word positions for phrase mining.

Input texts have non-null `doc` (a numeric id), `lang` and `text` columns. They are tokenized one
slice at a time with Arrow, so Spark doesn't have to allocate a string for every word occurrence.

A `position` counts both the words and the phrase delimiters before it, so it also encodes segment
boundaries: two words have consecutive positions only if they are adjacent within one segment.
"""

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillbook.llm.arrays import preaggregate_counts, concat_ranges, iter_text_slices

# Phrases never span any of these characters.
PHRASE_DELIMITERS = ".,;:!?\n\v\f\r"

# Lowercases A-Z and maps every phrase delimiter to a period.
NORMALIZATION_TABLE = bytes.maketrans(
    (ascii_uppercase + PHRASE_DELIMITERS).encode(),
    (ascii_lowercase + "." * len(PHRASE_DELIMITERS)).encode(),
)

# Tokens other than words that result from splitting normalized text.
NON_WORD_TOKENS = pa.array(["", "."])

WORD_COUNTS_SCHEMA = "lang string, word string, count bigint"
WORD_POSITIONS_SCHEMA = "doc bigint, position int, id bigint, lang string, word string"


def _tokenize_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, pa.Array, pa.Array]]:
    """Yield `(lang, doc_ids, token_lists)` for each language in each batch slice."""
    for chunk in (
        batch[rows] for batch in batches for rows in iter_text_slices(batch["text"])
    ):
        for lang in chunk["lang"].unique():
            texts = chunk.filter(pc.equal(chunk["lang"], lang))
            raw_texts = texts["text"].cast(pa.large_binary()).to_pylist()
            normalized = [
                text.translate(NORMALIZATION_TABLE).replace(b".", b" . ")
                for text in raw_texts
            ]
            yield lang, texts["doc"], pc.ascii_split_whitespace(
                pa.array(normalized, lang.type)
            )


def _count_batch_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, _, token_lists in _tokenize_by_language(batches):
        words, counts = token_lists.flatten().value_counts().flatten()
        columns = {"lang": pa.repeat(lang, len(words)), "word": words, "count": counts}
        yield pa.record_batch(columns).filter(
            pc.invert(pc.is_in(words, NON_WORD_TOKENS))
        )


def _extract_word_positions(
    batches: Iterator[pa.RecordBatch], known: pa.Table
) -> Iterator[pa.RecordBatch]:
    for lang, doc_ids, token_lists in _tokenize_by_language(batches):
        tokens = token_lists.flatten()
        token_counts = token_lists.value_lengths().to_numpy()
        lang_vocab = known.filter(pc.equal(known["lang"], lang))
        # One lookup separates known words, unknown words (-1) and non-words (the last indices).
        value_set = pa.concat_arrays(
            [*lang_vocab["word"].chunks, NON_WORD_TOKENS.cast(lang_vocab["word"].type)]
        )
        vocab_indices = pc.index_in(tokens, value_set).fill_null(-1).to_numpy()
        word_indices = np.flatnonzero(vocab_indices < len(lang_vocab))
        vocab_indices = vocab_indices[word_indices]
        yield pa.record_batch(
            {
                "doc": np.repeat(doc_ids.to_numpy(), token_counts)[word_indices],
                "position": concat_ranges(0, token_counts)[word_indices].astype(
                    np.int32
                ),
                "id": lang_vocab["id"]
                .combine_chunks()
                .take(pa.array(vocab_indices, mask=vocab_indices < 0)),
                "lang": pc.if_else(vocab_indices < 0, lang, None),
                "word": tokens.take(pa.array(word_indices, mask=vocab_indices >= 0)),
            }
        )


def partial_word_counts(texts: DataFrame) -> DataFrame:
    """Return pre-aggregated rows of `lang`, `word` and `count` that sum to each word's total."""
    return texts.mapInArrow(
        lambda batches: preaggregate_counts(_count_batch_words(batches)),
        WORD_COUNTS_SCHEMA,
    )


def placed_words(texts: DataFrame, known: DataFrame) -> DataFrame:
    """Return each word's `doc` and `position`, with its `id` if known, else its `lang` and `word`.

    `known` maps a subset of words to their `id`. It is broadcast, so the caller must bound its size.
    """
    broadcast_vocab = texts.sparkSession.sparkContext.broadcast(known.toArrow())
    return texts.mapInArrow(
        lambda batches: _extract_word_positions(batches, broadcast_vocab.value),
        WORD_POSITIONS_SCHEMA,
    )
