from urllib.parse import unquote

import numpy as np
import pytest
from pyspark.errors import PySparkException

from tests.support import bag
from tillbook.llm import token_counts
from tillbook.llm.token_counts import count_tokens

EOS_TOKEN_ID = 0x0102

# Adjacent IDs 0x0200 and 0x0001 form the EOS byte pattern across a token boundary.
FILES = {
    "plain.bin": [
        5,
        6,
        EOS_TOKEN_ID,
        7,
        EOS_TOKEN_ID,
        EOS_TOKEN_ID,
        0x0200,
        0x0001,
        EOS_TOKEN_ID,
    ],
    "same as plain.bin": [
        5,
        6,
        EOS_TOKEN_ID,
        7,
        EOS_TOKEN_ID,
        EOS_TOKEN_ID,
        0x0200,
        0x0001,
        EOS_TOKEN_ID,
    ],
    "cut off.bin": [EOS_TOKEN_ID, *[9] * 200, EOS_TOKEN_ID, 1, 2, 3],
    "no separator.bin": [4] * 17,
    "empty.bin": [],
    "random.bin": np.random.default_rng(0)
    .choice([EOS_TOKEN_ID, 1, 2, 3, 4, 5], 300)
    .tolist(),
}


def brute_force_document_spans(filename: str, token_ids: list[int]) -> list[tuple]:
    rows, start = [], 0
    for offset, token in enumerate(token_ids):
        if token == EOS_TOKEN_ID:
            rows.append((filename, len(rows), start, offset - start, True))
            start = offset + 1
    return rows + [(filename, len(rows), start, len(token_ids) - start, False)] * (
        start < len(token_ids)
    )


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u2", 7), (">u4", 1000)]
)
def test_counts_match_sequential_scan(
    spark, tmp_path, monkeypatch, dtype, block_tokens
):
    monkeypatch.setattr(token_counts, "BLOCKS_PER_BAND", 4)
    for filename, token_ids in FILES.items():
        np.array(token_ids, dtype).tofile(tmp_path / filename)
    counts_df = count_tokens(
        spark, str(tmp_path), EOS_TOKEN_ID, dtype=dtype, block_tokens=block_tokens
    )
    actual = (
        (unquote(file.rpartition("/")[2]), *rest) for file, *rest in counts_df.collect()
    )
    assert bag(actual) == bag(
        row
        for filename, token_ids in FILES.items()
        for row in brute_force_document_spans(filename, token_ids)
    )


def test_empty_directory(spark, tmp_path):
    assert count_tokens(spark, str(tmp_path), EOS_TOKEN_ID).collect() == []


def test_raises_on_file_truncated_mid_token(spark, tmp_path):
    (tmp_path / "broken.bin").write_bytes(b"abc")
    with pytest.raises(PySparkException, match="whole ids"):
        count_tokens(spark, str(tmp_path), EOS_TOKEN_ID)
