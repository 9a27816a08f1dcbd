from itertools import product

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.texts import replace_random_words, random_text
from tests.support import bag, create_df
from tillbook.llm import bpe
from tillbook.llm.corpus import DOCUMENT_SCHEMA
from tillbook.llm.vocabulary import Vocabulary
from tillbook.llm.workspace import stored

# Two synthetic languages with disjoint alphabets.
ALPHABETS = {"aa": "abcdefgh", "bb": "mnopqrst"}
ITEM = random_text(20, "item", ALPHABETS["aa"])
PASSAGE = random_text(60, "passage", ALPHABETS["aa"])


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = create_df(spark, "item_id bigint, text string", [(1, ITEM)])
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_produces_expected_output(spark, folder):
    def make_row(
        doc_id: int | None, text: str | None, lang: str | None = "aa"
    ) -> tuple:
        return doc_id, text, lang, None, text and len(text) or None

    def make_text(seed: int, num_words: int = 100) -> str:
        return random_text(num_words, seed, ALPHABETS["aa"])

    clean = [
        make_row(n, random_text(100, n, ALPHABETS[lang]), lang)
        for n, lang in enumerate(["aa", "bb"] * 15)
    ]
    clean += [
        make_row(40, f"{make_text(40)} {PASSAGE}"),
        make_row(41, make_text(41, 20_000)),
        make_row(None, make_text(0)),
    ]
    invalid = [
        make_row(50, None),
        make_row(51, ""),
        make_row(52, "12 34"),
        make_row(53, "Привет, мир! " * 9, None),
    ]
    duplicates = [
        clean[2],
        make_row(60, make_text(0)),
        make_row(61, replace_random_words(make_text(0), 1, 0)),
    ]
    with_passage = make_row(70, f"{make_text(70)} {PASSAGE} {make_text(71)}")
    without_passage = make_row(70, f"{make_text(70)} {make_text(71)}")
    contaminated = make_row(80, f"{make_text(80)} {ITEM}")
    unlabelled = make_row(42, make_text(42), None)
    docs = create_df(
        spark,
        DOCUMENT_SCHEMA,
        [*clean, unlabelled, *invalid, *duplicates, with_passage, contaminated],
    )
    clean.append(make_row(42, make_text(42)))

    extra_rows_by_stage = [
        [*duplicates, with_passage, contaminated],
        [with_passage, contaminated],
        [without_passage, contaminated],
        [without_passage],
    ]
    conflicting_columns = {
        name: lit(1) for name in ("rejected", "component_id", "removed", "token_ids")
    }
    for (_, stage), extra_rows in zip(corpus_pipeline.STAGES, extra_rows_by_stage):
        docs = stored(stage(spark, docs.withColumns(conflicting_columns), folder))
        assert docs.dtypes == create_df(spark, DOCUMENT_SCHEMA, []).dtypes
        assert bag(docs) == bag([*clean, *extra_rows])

    tokenized_rows = corpus_pipeline.STAGES[-1][1](
        spark, docs.withColumns(conflicting_columns), folder
    ).collect()
    tokenizer = Vocabulary.load().encoding()
    decoded = (
        (doc.doc_id, tokenizer.decode(doc.token_ids), doc.round_trips)
        for doc in tokenized_rows
    )
    assert bag(decoded) == bag((*doc[:2], True) for doc in [*clean, without_passage])


def test_rows_without_text_or_language_pass_every_stage(spark, folder):
    rows = [
        (1, None, None, None, None),
        (2, "", None, "web", 0),
        (None, " \n", None, None, 2),
    ]
    docs = create_df(spark, DOCUMENT_SCHEMA, rows)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert bag(stage(spark, docs, folder)) == bag(rows)
    tokenized_df = corpus_pipeline.tokenize(spark, docs.filter("doc_id > 0"), folder)
    assert bag(tokenized_df.select("n_tokens", "round_trips")) == bag([(0, True)] * 2)


def test_large_set_of_repeated_words_is_encoded_once_per_word(
    spark, folder, monkeypatch
):
    words = [
        " " + "".join(letters) for letters in product("abcdefghijklmnop", repeat=4)
    ]
    texts = ["".join(words[start::16]) for start in range(16)] * 2
    original_dictionary = bpe._dictionary
    recorded_words = []

    def spy_dictionary(words_df, *args):
        recorded_words.extend(row.word for row in words_df.collect())
        return original_dictionary(words_df, *args)

    monkeypatch.setattr(bpe, "_dictionary", spy_dictionary)
    docs = create_df(
        spark,
        DOCUMENT_SCHEMA,
        [(n, text, None, None, None) for n, text in enumerate(texts)],
    )
    tokenized_rows = (
        corpus_pipeline.tokenize(spark, docs, folder).orderBy("doc_id").collect()
    )
    tokenizer = Vocabulary.load().encoding()
    assert len(recorded_words) == len(words) and set(recorded_words) == set(words)
    assert [row.token_ids for row in tokenized_rows] == list(
        map(tokenizer.encode_ordinary, texts)
    )


def test_run_on_an_empty_table(spark, folder):
    create_df(spark, DOCUMENT_SCHEMA, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
