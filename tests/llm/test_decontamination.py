import re

import pytest
from pyspark.sql.functions import lit

from tests.llm.texts import documents, replace_random_words, random_text, make_shingles
from tests.support import assert_matches_sql, bag, create_df
from tillbook.llm.decontamination import drop_contaminated, find_contamination
from tillbook.llm.queries import benchmark_leaks

ITEM_SCHEMA = "item_id bigint, text string"
ITEMS = [
    (size, random_text(size, ("item", size)))
    for size in (1, 3, 5, 6, 9, 14, 30, 64, 200)
]
ITEMS += [ITEMS[4], (None, random_text(20, "nameless")), (300, None), (301, " ?! ")]


def make_test_documents() -> list[tuple]:
    texts = [
        None,
        "",
        random_text(300, "clean"),
        f"{random_text(30_000, 'long')} {ITEMS[5][1]}",
    ]
    for size, item in ITEMS[:11]:
        texts += [
            item,
            f"{random_text(40, size)}\n{item.upper().replace(' ', ',  ')}! {random_text(9, 0)}",
        ]
        words = item.split()
        texts += [
            f"{random_text(50, n)} {replace_random_words(item, 1, n)}" for n in range(4)
        ]
        texts += [
            " ".join(words[: len(words) * percent // 100])
            for percent in (78, 82, 86, 90)
        ]
    rows = list(enumerate(texts))
    return [*rows, rows[10], (None, ITEMS[6][1])]


def brute_force_contamination(docs: list[tuple]) -> list[tuple]:
    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"\w+", (text or "").lower())

    matches = []
    for item_id, item in set(ITEMS):
        item_shingles = make_shingles(tokenize(item), 5)
        for doc_id, text in set(docs):
            overlap = len(
                item_shingles
                & make_shingles(tokenize(text), min(5, len(tokenize(item))))
            )
            if doc_id is not None and overlap and 5 * overlap >= 4 * len(item_shingles):
                matches.append(
                    (
                        doc_id,
                        item_id,
                        overlap,
                        len(item_shingles),
                        overlap / len(item_shingles),
                    )
                )
    return matches


@pytest.mark.parametrize(("session", "limit"), [("spark", 10_000), ("harsh_spark", 0)])
def test_find_contamination_matches_brute_force(request, session, limit):
    spark = request.getfixturevalue(session)
    rows = make_test_documents()
    docs = documents(spark, rows).withColumns({"words": lit(1), "item_id": lit(2)})
    result = find_contamination(
        docs, create_df(spark, ITEM_SCHEMA, ITEMS), max_broadcast_values=limit
    )
    expected = brute_force_contamination(rows)
    assert any(row[-1] == 0.8 for row in expected)
    assert bag(result) == bag(expected)


def test_query_matches_sql(spark, sample_data):
    sf_dir = str(sample_data / "sf0.01")
    assert_matches_sql(benchmark_leaks(spark, sf_dir), benchmark_leaks, sf_dir)


def test_empty_tables(spark):
    docs = documents(spark, [(1, "some text"), (None, None)])
    items = create_df(spark, ITEM_SCHEMA, ITEMS)
    assert bag(drop_contaminated(docs, items.limit(0))) == bag(docs)
    assert find_contamination(documents(spark, []), items).collect() == []
