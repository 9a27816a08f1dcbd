import random
from collections import Counter
from hashlib import sha256
from string import ascii_lowercase

import pyarrow as pa
import pytest
import regex
from pyspark.sql.functions import col, lit

from tests.llm.texts import documents, get_executed_plan, random_text
from tests.support import bag, create_df
from tillbook.llm import bpe
from tillbook.llm.arrays import preaggregate_counts
from tillbook.llm.corpus import read_documents
from tillbook.llm.queries import bpe_round_trips
from tillbook.llm.vocabulary import Vocabulary

ALPHABET = "aab  \n\t\r'stl.=-09é日本😀  \u0085\x1c\x00́٣"
TEXTS = [
    None,
    "",
    "It's  what they'll've said,\n\n  isn't it? <|endoftext|>   ",
    "Привет, мир! 你好，世界。 مرحبا 👩‍👩‍👧 ½ Ⅷ",
    "a" * 100_001,
    "=" * 999 + " " * 1001 + "abab" * 500,
    random_text(150, "one word").replace(" ", ""),
    random_text(20_000, "long"),
    *("".join(random.Random(n).choices(ALPHABET, k=n)) for n in range(120)),
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.mark.parametrize("dictionary_words", [0, 40, 100_000])
def test_encoding_matches_reference_and_round_trips(
    spark, vocabulary, dictionary_words
):
    rows = [*enumerate(TEXTS), (2, TEXTS[2]), (None, TEXTS[3])]
    docs = documents(spark, rows).withColumns({"token_ids": lit("old"), "word": lit(7)})
    encoded = bpe.encode(docs, vocabulary, dictionary_words=dictionary_words)
    plan = get_executed_plan(encoded)
    assert "EvalPython" not in plan, "encoding stays in the JVM"
    assert (
        "aggregate([], struct(table_0, Subquery" in plan
    ), "no table is copied into each row"
    result = encoded.withColumn(
        "decoded", bpe.decode(col("token_ids"), vocabulary)
    ).collect()
    reference = vocabulary.encoding()
    assert bag((row.doc_id, row.text, row.word) for row in result) == bag(
        (*r, 7) for r in rows
    )
    for row in result:
        assert row.token_ids == reference.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()


@pytest.mark.parametrize("common_words", [0, 40])
def test_serialized_dictionary_matches_reference(
    spark, vocabulary, monkeypatch, common_words
):
    monkeypatch.setattr(bpe, "COMMON_WORDS", common_words)
    delimiter_text = "".join(
        f"a{bpe.WORD_START * n}b{bpe.WORD_END * n}" for n in (1, 2)
    )
    texts = [*TEXTS[2:4], *TEXTS[7:], delimiter_text] * 2 + ["words that occur once"]
    reference = vocabulary.encoding()
    for row in bpe.encode(documents(spark, enumerate(texts)), vocabulary).collect():
        assert row.token_ids == reference.encode_ordinary(row.text)


def test_serialized_lookup_matches_only_whole_words(spark):
    ids_by_word = {"ab": [1, 20], "b": [300], "abc": [4]}
    entries = [
        *ids_by_word.items(),
        (f"{bpe.WORD_START}x", [5]),
        (f"y{bpe.WORD_END}", [6]),
    ]
    cross_entry_word = f"ab{bpe.WORD_END}1,20{bpe.WORD_START}b"
    words = [
        *ids_by_word,
        "a",
        "bc",
        "20",
        "x",
        "y",
        bpe.WORD_START,
        bpe.WORD_END,
        cross_entry_word,
    ]
    schema = "word string, entries array<struct<word string, ids array<int>>>"
    df = create_df(
        spark, schema, [*((word, entries) for word in words), ("no slot", None)]
    )
    result = df.select(
        "word",
        bpe._lookup_serialized_ids(bpe._serialize_entries(col("entries")), col("word")),
    )
    assert dict(result.collect()) == {
        word: ids_by_word.get(word) for word in [*words, "no slot"]
    }


def test_word_counts_match_regex_on_full_texts(spark, vocabulary):
    texts = [*TEXTS[:8], "if x:\n    y  =  1 \n\t z ", " lead", " lead"]
    words = (
        word for text in texts for word in regex.findall(vocabulary.pattern, text or "")
    )
    expected = Counter(
        word for word in words if len(word.encode()) <= bpe.MAX_DICTIONARY_WORD_BYTES
    )
    assert (
        dict(bpe._count_words(documents(spark, enumerate(texts)), vocabulary).collect())
        == expected
    )


def test_preaggregation_flushes_at_byte_limit_and_preserves_counts():
    batch = pa.record_batch({"word": ["a", "b", "a"], "count": [1, 2, 3]})
    aggregated = pa.Table.from_batches(
        preaggregate_counts([batch] * 3, most_bytes=2 * batch.nbytes)
    )
    assert sorted(zip(*aggregated.to_pydict().values())) == [
        ("a", 4),
        ("a", 8),
        ("b", 2),
        ("b", 4),
    ]


def test_query_digests_match_reference(spark, sample_data, vocabulary):
    sf_dir = str(sample_data / "sf0.001")
    reference = vocabulary.encoding()
    expected = []
    for doc in read_documents(spark, sf_dir).collect():
        ids = reference.encode_ordinary(doc.text)
        texts = (",".join(map(str, ids)), doc.text)
        digests = (sha256(text.encode()).hexdigest() for text in texts)
        expected.append((doc.doc_id, len(ids), *digests))
    assert bag(bpe_round_trips(spark, sf_dir)) == bag(expected)


def test_decoding_keeps_partial_characters_and_skips_unknown_ids(spark, vocabulary):
    lead_byte_id = vocabulary.pieces.index(b"\xe6")
    ids_df = create_df(
        spark, "ids array<int>", [(None,), ([],), ([lead_byte_id, None, -1, 10**6],)]
    )
    decoded = ids_df.select(bpe.decode(col("ids"), vocabulary)).collect()
    assert [row[0] for row in decoded] == [None, b"", b"\xe6"]


def test_empty_table(spark, vocabulary):
    assert bpe.encode(documents(spark, []), vocabulary).collect() == []


def test_vocabulary_requires_every_byte():
    with pytest.raises(ValueError, match="every byte"):
        Vocabulary((b"a", b"b"))


def test_pretokenization_matches_reference_across_unicode_blocks(spark, vocabulary):
    code_points = [
        *range(0, 0xD800, 13),
        *range(0xE000, 0x33500, 13),
        0x870,
        0x9FFF,
        0x1E4F0,
    ]
    texts = [
        "".join(f"{chr(cp)}'s 1{chr(cp)}\n" for cp in code_points[n::8])
        for n in range(8)
    ]
    encoded = bpe.encode(
        documents(spark, enumerate(texts)), vocabulary, dictionary_words=0
    )
    reference = vocabulary.encoding()
    for row in encoded.collect():
        assert row.token_ids == reference.encode_ordinary(row.text)


def test_very_long_random_words_match_reference(spark, vocabulary):
    rng = random.Random(1)
    words = [
        "".join(rng.choices(ascii_lowercase, k=80_000)),
        "".join(rng.choices("acgt", k=900)),
    ]
    words.append(
        "".join(rng.choices(["e" * 90, "the", "ing", "é日", "ationally", "st"], k=900))
    )
    encoded = bpe.encode(documents(spark, enumerate(words)), vocabulary).collect()
    reference = vocabulary.encoding()
    assert [row.token_ids for row in encoded] == list(
        map(reference.encode_ordinary, words)
    )


def test_words_around_long_word_threshold_match_reference(spark, vocabulary):
    rng = random.Random(2)
    sizes = range(bpe.LONG_WORD_TOKENS - 3, bpe.LONG_WORD_TOKENS + 5)
    alphabets = ("e", "=", "\x01", "ab", "qzx", ascii_lowercase)
    words = [
        "".join(rng.choices(alphabet, k=size))
        for size in sizes
        for alphabet in alphabets
    ]
    encoded = bpe.encode(documents(spark, enumerate(words)), vocabulary).collect()
    reference = vocabulary.encoding()
    assert [row.token_ids for row in encoded] == list(
        map(reference.encode_ordinary, words)
    )
