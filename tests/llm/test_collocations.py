import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.llm.texts import TO_LOWER, get_executed_plan
from tests.support import assert_matches_sql, bag, create_df
from tillbook.llm import collocations as mining
from tillbook.llm.collocations import frequent_phrases, mine_collocations
from tillbook.llm.phrase_words import placed_words
from tillbook.llm.queries import collocations
from tillbook.session import clone_session

TEXT_SCHEMA = "lang string, text string"


def make_test_texts() -> list[tuple]:
    rng = random.Random(5)
    tokens = [
        "a",
        "A",
        "b",
        "c",
        "É",
        "é",
        "ÉTÉ",
        "😀",
        "￮",
        "new york",
        "x y",
        "\t",
        ".",
    ]
    rows = [
        (rng.choice(["en", "fr", "und", None]), " ".join(rng.choices(tokens, k=size)))
        for size in range(90)
    ]
    rows += [
        ("en", None),
        (None, None),
        ("de", ""),
        ("de", " ,\n"),
        ("la", "one\vtwo\fone\rtwo"),
    ]
    return [
        *rows,
        ("la", "ho " * 30_000),
        *[("it", "sei parole in una sola frase")] * 7,
    ]


def count_phrases(rows: list[tuple], max_words: int) -> Counter:
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(TO_LOWER)):
            words = re.findall(r"[^ \t]+", segment)
            for size in range(1, max_words + 1):
                phrases = zip(*(words[start:] for start in range(size)))
                counts.update((lang or "und", phrase) for phrase in phrases)
    return counts


def brute_force_collocations(
    rows: list[tuple], min_count: int, percent: int, top: int
) -> list[tuple]:
    counts, result = count_phrases(rows, 5), []
    for lang in {lang for lang, _ in counts}:
        freq = {
            words: count
            for (phrase_lang, words), count in counts.items()
            if phrase_lang == lang
        }
        n_words = sum(count for words, count in freq.items() if len(words) == 1)
        candidates = {
            f" {' '.join(w)} ": w for w in freq if len(w) > 1 and freq[w] >= min_count
        }
        scored = []
        for text, words in candidates.items():
            superphrase_counts = (
                freq[w]
                for other, w in candidates.items()
                if text in other and text != other
            )
            if all(100 * count < percent * freq[words] for count in superphrase_counts):
                splits = [
                    (k, freq[words[:k]], freq[words[k:]]) for k in range(1, len(words))
                ]
                score, _, *split_counts = min(
                    (1000 * freq[words] * n_words // (x * y), k, x, y)
                    for k, x, y in splits
                )
                scored.append((text[1:-1], freq[words], *split_counts, n_words, score))
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        result += [(lang, rank, *row) for rank, row in enumerate(scored[:top], 1)]
    return result


@pytest.mark.parametrize(
    ("session", "percent", "top"), [("spark", 100, 2000), ("harsh_spark", 60, 25)]
)
def test_collocations_match_brute_force(request, session, percent, top):
    rows = make_test_texts()
    docs = create_df(request.getfixturevalue(session), TEXT_SCHEMA, rows)
    docs_with_name_collisions = docs.withColumns(
        {name: lit(1) for name in ("doc", "word", "id", "count", "n")}
    )
    result = mine_collocations(
        docs_with_name_collisions, min_count=3, absorbed_percent=percent, top=top
    )
    assert bag(result) == bag(brute_force_collocations(rows, 3, percent, top))


def test_phrase_counts_are_complete_with_low_broadcast_limit(harsh_spark):
    rows = [*make_test_texts(), ("en", f"{'long' * 40} word " * 5)]
    sizes = {"bucket_words": 3000, "broadcast_groups": 6}
    result = frequent_phrases(
        create_df(harsh_spark, TEXT_SCHEMA, rows), min_count=4, max_words=3, **sizes
    )
    expected = {
        key: count for key, count in count_phrases(rows, 3).items() if count >= 4
    }
    assert {
        (row.lang, tuple(row.words)): row["count"] for row in result.collect()
    } == expected
    assert expected["la", ("ho", "ho", "ho")] == 29_998


def test_scores_are_exact_beyond_64_bits(spark):
    count = 10**16 + 1
    left = 3 * 10**16 + 7
    right = 10**16 + 3
    n_words = 9 * 10**16 + 5
    schema = "words array<string>, count bigint, n bigint, prefix_counts array<bigint>"
    rows = [(["x", "y"], count, n_words, [left, count], [count, right])]
    phrase_df = create_df(spark, f"{schema}, suffix_counts array<bigint>", rows)
    (split,) = phrase_df.select(mining._min_score_split()).first()
    assert split.score == 1000 * count * n_words // (left * right) == 2999


def test_sort_merge_join_avoids_shuffle_and_sort(spark):
    occurrences = create_df(
        spark, mining.OCCURRENCE_SCHEMA, [(1, 0, 7), (1, 1, 8), (1, 3, 9), (2, 4, 7)]
    )
    session = clone_session(spark, mining.MINING_SPARK_CONF)
    table = mining._OccurrenceTable(session, occurrences.repartition(4, "doc"), 4)
    plan = get_executed_plan(table.adjacent_pairs())
    assert "SortMergeJoin" in plan and "Exchange" not in plan and "Sort [" not in plan
    assert bag(table.adjacent_pairs()) == bag([(1, 0, 7, 8)])


def test_positions_are_adjacent_only_within_a_segment(spark):
    rows = [
        (1, "en", "A \t b,a\x1c\x00é"),
        (2, "en b", "a"),
        (3, "en", ""),
        (4, "en", " ?! "),
    ]
    word_ids = create_df(
        spark, "lang string, word string, id bigint", [("en", "a", 7), ("en", "b", 8)]
    )
    assert bag(
        placed_words(create_df(spark, f"doc bigint, {TEXT_SCHEMA}", rows), word_ids)
    ) == bag(
        [
            (1, 0, 7, None, None),
            (1, 1, 8, None, None),
            (1, 3, None, "en", "a\x1c\x00é"),
            (2, 0, None, "en b", "a"),
        ]
    )


def test_texts_without_words_yield_no_collocations(spark):
    assert (
        mine_collocations(
            create_df(spark, TEXT_SCHEMA, [(None, None), ("en", " . ")])
        ).collect()
        == []
    )


def test_empty_table(spark):
    assert mine_collocations(create_df(spark, TEXT_SCHEMA, [])).collect() == []


def test_query_matches_sql(spark, sample_data):
    sf_dir = sample_data / "sf0.01"
    result = collocations(spark, str(sf_dir))
    assert_matches_sql(result, collocations, sf_dir)
    assert result.sparkSession is spark and not result.isEmpty()
