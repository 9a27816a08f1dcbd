import re
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, split, when

from tests.llm.texts import TO_LOWER, documents, random_text
from tests.support import bag, create_df
from tillbook.llm.corpus import is_held_out, read_documents
from tillbook.llm.language_id import identify_languages, train_language_model
from tillbook.llm.queries import predicted_languages


@pytest.fixture(scope="module")
def docs(spark, sample_data):
    return read_documents(spark, sample_data / "sf0.01")


@pytest.fixture(scope="module")
def model(docs):
    return train_language_model(docs.filter(~is_held_out()), max_docs=400)


def test_held_out_accuracy_and_rejection_rate(docs, model):
    rows = identify_languages(docs.filter(is_held_out()), model).collect()
    assert np.mean([row.lang_pred == row.lang for row in rows]) > 0.97
    assert np.mean([row.rejected for row in rows]) < 0.02


def test_single_word_scores_are_calibrated(docs, model):
    word = explode(F.slice(split("text", " "), 4, 8))
    words = docs.filter(is_held_out()).withColumn("text", word)
    rows = identify_languages(words, model).filter(col("lang_pred") != "und").collect()
    is_correct = np.array([row.lang_pred == row.lang for row in rows])
    is_rejected = np.array([row.rejected for row in rows])
    assert abs(np.mean([row.score for row in rows]) - is_correct.mean()) < 0.08
    assert is_correct[~is_rejected].mean() > is_correct[is_rejected].mean() + 0.2


def test_handles_edge_case_rows(spark, docs, model):
    german = docs.filter("lang = 'de' AND n_chars > 1000").first().text
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 €"),
        (4, "你好，世界。Привет, мир!"),
        (5, german * 300),
    ]
    edge_case_docs = documents(spark, [*rows, (None, german), (None, german)])
    result = identify_languages(
        edge_case_docs.withColumns({"score": lit("?"), "lang": lit("en")}), model
    )
    assert result.columns == [
        "doc_id",
        "text",
        "score",
        "lang",
        "lang_pred",
        "rejected",
    ]
    predictions = result.collect()
    assert [(row.lang_pred, row.score, row.rejected) for row in predictions[:3]] == [
        ("und", 0, True)
    ] * 3
    assert predictions[3].rejected and predictions[3].lang_pred in model.languages
    assert [(row.lang_pred, row.rejected) for row in predictions[4:]] == [
        ("de", False)
    ] * 3


def test_prediction_uses_full_text(spark, docs, model):
    long_docs = docs.filter("n_chars > 2000")
    french, english = (
        long_docs.filter(col("lang") == lang).first().text for lang in ("fr", "en")
    )
    mixed_docs = documents(spark, [(1, french[:2000] * 50 + english[:2000] * 400)])
    assert identify_languages(mixed_docs, model).first().lang_pred == "en"


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        ([(1, "hello", None), (2, None, "en"), (3, "42", "en")], ["und"] * 3),
        ([(1, "hello", "en"), (1, "hello", "en"), (None, "bonjour", None)], ["en"] * 3),
    ],
)
def test_training_on_empty_or_minimal_data(spark, rows, expected):
    training_docs = create_df(spark, "doc_id bigint, text string, lang string", rows)
    result = identify_languages(training_docs, train_language_model(training_docs))
    assert [row.lang_pred for row in result.collect()] == expected


def test_query_ignores_held_out_labels(spark, sample_data, tmp_path):
    sf_dir = str(sample_data / "sf0.001")
    lang = when(is_held_out(), "xx").otherwise(col("lang"))
    relabeled_docs = read_documents(spark, sf_dir).withColumns(
        {"lang": lang, "source": lit("other")}
    )
    relabeled_docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert bag(predicted_languages(spark, str(tmp_path))) == bag(
        predicted_languages(spark, sf_dir)
    )


def test_model_includes_every_labeled_language(spark):
    rows = [(n, random_text(5, n), f"made-up {n}") for n in range(520)]
    labeled_docs = create_df(spark, "doc_id bigint, text string, lang string", rows)
    assert len(train_language_model(labeled_docs, subwords_per_doc=16).languages) == 520


def test_scores_match_reference_mean_pooling_and_softmax(spark, docs, model):
    def hash_to_bucket(subword: bytes) -> int:
        value = int.from_bytes(subword.rjust(4, b"\0"), "little")
        return (((value ^ value >> 15) + len(subword)) * 0x9E3779B1 % 2**32 >> 15) + 1

    texts = [row.text[:20] for row in docs.filter("n_chars > 500").limit(12).collect()]
    for row in identify_languages(documents(spark, enumerate(texts)), model).collect():
        words = re.findall(rb"[a-z\x80-\xff]+", row.text.translate(TO_LOWER).encode())
        buckets = [
            hash_to_bucket((b"\0" + word + b"\0")[start : start + size])
            for word in words
            for size in (2, 3, 4)
            for start in range(len(word) + 3 - size)
        ]
        scale = model.sharpness * len(buckets) / (len(buckets) + model.half_evidence)
        logits = (
            model.embeddings[buckets].mean(axis=0, dtype=float) @ model.weights * scale
        )
        assert row.lang_pred == model.languages[logits.argmax()]
        assert row.score == pytest.approx(
            1 / np.exp(logits - logits.max()).sum(), rel=1e-3
        )


def test_ties_are_broken_alphabetically(spark, model):
    zero_weight_model = replace(model, weights=np.zeros_like(model.weights))
    row = identify_languages(
        documents(spark, [(1, "\u9fff")]), zero_weight_model
    ).first()
    assert (row.lang_pred, row.score) == (
        min(model.languages),
        1 / len(model.languages),
    )
