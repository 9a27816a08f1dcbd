"""Byte-level BPE vocabularies, loaded from rank files."""

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from tillbook.llm.arrays import sizes_to_offsets, to_list_array, iter_text_slices

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization pattern: splits a text into words that are encoded independently.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


@dataclass(frozen=True)
class Vocabulary:
    """The byte sequence of each token, indexed by token id. The id is also the BPE merge rank."""

    pieces: tuple[bytes, ...]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if len({piece for piece in self.pieces if len(piece) == 1}) != 256:
            raise ValueError("a byte-level vocabulary needs a token for every byte")

    @classmethod
    def load(
        cls, name: str = MULTILINGUAL_RANKS, folder: str | None = None
    ) -> "Vocabulary":
        """Load a file with a Base64 token and rank per line. `folder` defaults to `TOKENIZER_DIR`."""
        lines = (
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
        )
        pieces_by_rank = {
            int(rank): base64.b64decode(piece)
            for piece, rank in map(bytes.split, lines)
        }
        if pieces_by_rank.keys() != set(range(len(lines))):
            raise ValueError(f"the ranks in {name} don't count up from 0")
        return cls(tuple(pieces_by_rank[rank] for rank in range(len(lines))))

    @property
    def end_of_document(self) -> int:
        """The end-of-document id, which is the first unused token id."""
        return len(self.pieces)

    def ranks(self) -> dict[bytes, int]:
        return {piece: rank for rank, piece in enumerate(self.pieces)}

    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks",
            pat_str=self.pattern,
            mergeable_ranks=self.ranks(),
            special_tokens={},
        )


def encoded_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    """Yield small batches with `text` replaced by tiktoken `token_ids`, treating null as empty."""
    encoding = vocabulary.encoding()
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            texts = (text.as_py() or "" for text in batch["text"][row_slice])
            encoded_texts = [
                encoding.encode_to_numpy(text, disallowed_special=()) for text in texts
            ]
            offsets = sizes_to_offsets(np.array([len(ids) for ids in encoded_texts]))
            token_ids = to_list_array(
                np.concatenate(encoded_texts).view(np.int32), offsets
            )
            yield batch[row_slice].drop_columns("text").append_column(
                "token_ids", token_ids
            )
