import random
from collections import defaultdict
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from tests.llm.texts import documents, random_text
from tests.support import bag, create_df
from tillbook.llm.corpus import read_documents
from tillbook.llm.packing import (
    to_batch_matrix,
    assign_best_fit,
    pack_sequences,
    pack_texts,
    write_sequences,
)
from tillbook.llm.queries import packed_sequences
from tillbook.llm.vocabulary import Vocabulary

ENCODED_SCHEMA = "doc_id bigint, token_ids array<int>"


def validate_and_extract_segments(
    sequences: list, eos_id: int, dtype: str = "<u2"
) -> list[tuple]:
    """Validate position IDs and padding, then return (doc_id, part, tokens) for each segment."""
    input_ids = to_batch_matrix([row.input_ids for row in sequences], dtype).tolist()
    position_ids = to_batch_matrix(
        [row.position_ids for row in sequences], dtype
    ).tolist()
    segments = []
    for row, row_ids, row_positions in zip(sequences, input_ids, position_ids):
        assert row.cu_seqlens[0] == 0 and row.cu_seqlens[-1] == row.n_tokens
        assert set(row_ids[row.n_tokens :]) <= {eos_id} and not any(
            row_positions[row.n_tokens :]
        )
        for doc_id, part, (start, end) in zip(
            row.doc_ids, row.parts, pairwise(row.cu_seqlens), strict=True
        ):
            assert row_positions[start:end] == list(range(end - start))
            segments.append((doc_id, part, tuple(row_ids[start:end])))
    return segments


@settings(database=None)
@given(st.lists(st.integers(1, 16)), st.integers(16, 40))
def test_assigns_each_segment_to_best_fit_sequence(sizes, length):
    free_space = []
    for size, bin_index in zip(sizes, assign_best_fit(sizes, length), strict=True):
        if candidates := [space for space in free_space if space >= size]:
            assert free_space[bin_index] == min(candidates)
        else:
            assert bin_index == len(free_space)
            free_space.append(length)
        free_space[bin_index] -= size


def test_packs_known_input_into_expected_sequences(spark):
    rows = [(1, [1] * 2), (2, [2] * 4), (3, [3] * 12), (4, [4] * 2), (5, [5])]
    packed = (
        pack_sequences(create_df(spark, ENCODED_SCHEMA, rows), 0, length=8)
        .orderBy("sequence")
        .collect()
    )
    assert to_batch_matrix([row.input_ids for row in packed]).tolist() == [
        [3, 3, 3, 3, 3, 3, 3, 3],
        [2, 2, 2, 2, 0, 4, 4, 0],
        [3, 3, 3, 3, 0, 1, 1, 0],
        [5, 0, 0, 0, 0, 0, 0, 0],
    ]
    assert [row.cu_seqlens for row in packed] == [[0, 8], [0, 5, 8], [0, 5, 8], [0, 2]]


def test_pack_and_write_preserve_edge_case_rows(spark, tmp_path):
    rng = random.Random(0)
    rows = [(size, rng.choices(range(70_000), k=size)) for size in (*range(40), 5000)]
    rows += [(50, None), (51, [None, 1, None]), (None, [2, 3]), rows[7]]
    encoded_df = create_df(spark, ENCODED_SCHEMA, rows).withColumns(
        {"shard": lit("?"), "ids": lit(1)}
    )
    packed_df = pack_sequences(
        encoded_df, 70_000, length=16, dtype="<u4", shard_tokens=1000
    )
    written_rows = write_sequences(packed_df, str(tmp_path / "packed")).collect()

    expected = []
    for doc_id, token_ids in rows:
        tokens = (*(token for token in token_ids or () if token is not None), 70_000)
        expected += [
            (doc_id, start // 16, tokens[start : start + 16])
            for start in range(0, len(tokens), 16)
        ]
    assert bag(validate_and_extract_segments(written_rows, 70_000, "<u4")) == bag(
        expected
    )
    assert len({row.shard for row in written_rows}) == 6


def test_job_round_trips_documents_with_little_padding(spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    vocabulary = Vocabulary.load()
    sequences = packed_sequences(spark, data_dir).collect()
    tokens_by_doc = defaultdict(list)
    for doc_id, _, tokens in sorted(
        validate_and_extract_segments(sequences, vocabulary.end_of_document)
    ):
        tokens_by_doc[doc_id] += tokens
    tokenizer = vocabulary.encoding()
    texts = {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    }
    assert texts == {
        row.doc_id: row.text for row in read_documents(spark, data_dir).collect()
    }
    assert sum(row.n_tokens for row in sequences) > 0.98 * 2048 * len(sequences)


def test_empty_table_and_token_id_overflow(spark):
    assert pack_sequences(create_df(spark, ENCODED_SCHEMA, []), 0).collect() == []
    with pytest.raises(PySparkException, match="don't fit"):
        pack_sequences(create_df(spark, ENCODED_SCHEMA, [(1, [70_000])]), 0).collect()


def test_packs_edge_case_texts_without_truncation(spark):
    vocabulary = Vocabulary.load()
    rows = [
        (1, None),
        (2, ""),
        (3, random_text(30_000, "long")),
        (None, "no id"),
        *[(4, "twice")] * 2,
    ]
    docs = documents(spark, rows).withColumns({"token_ids": lit("?"), "shard": lit(1)})
    eos_id = vocabulary.end_of_document
    tokenizer = vocabulary.encoding()
    expected = []
    for doc_id, text in rows:
        tokens = (*tokenizer.encode_ordinary(text or ""), eos_id)
        expected += [
            (doc_id, start // 64, tokens[start : start + 64])
            for start in range(0, len(tokens), 64)
        ]
    assert bag(
        validate_and_extract_segments(
            pack_texts(docs, vocabulary, length=64).collect(), eos_id
        )
    ) == bag(expected)
    assert pack_texts(documents(spark, []), vocabulary).collect() == []
