import re
from itertools import groupby

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.texts import (
    documents,
    replace_random_words,
    is_similar,
    build_adjacency,
    random_text,
    make_shingles,
    find_component_roots,
    words_of,
)
from tests.support import bag
from tillbook.llm.paragraphs import Banding
from tillbook.llm.substring_dedup import deduplicate_substrings
from tillbook.llm.words import WordBatch

PASSAGE = random_text(50, "passage")


def make_test_documents() -> list[tuple]:
    texts = [
        None,
        "",
        random_text(300, "clean"),
        "short line\nshort line",
        "short line",
        "la " * 200,
    ]
    texts += [f"{random_text(30_000, 'long')} {PASSAGE}", "LA " * 70]
    for size in (49, 50, 51, 130):
        shared_text = random_text(size, ("quoted", size))
        for n in range(3):
            texts.append(
                f"{random_text(n * 40, (size, n))} {shared_text} {random_text(n * 25, (n, size))}"
            )
        texts.append(f"{random_text(9, size)} " + shared_text.replace(" ", "\n", 30))
    texts += [
        f"{random_text(5, n)}\n{replace_random_words(random_text(180, 'group'), n % 4, n)}\nend"
        for n in range(40)
    ]
    texts += [f"{PASSAGE} {random_text(4 + n, ('tail', n))}" for n in range(30)]
    texts.append(
        "\n".join([random_text(60, "twice"), "between", random_text(60, "twice")])
    )
    short_lines = [random_text(12, ("verse", n)) for n in range(5)]
    texts += [
        "\n".join(lines)
        for lines in (short_lines, short_lines[::-1], short_lines[1:], short_lines * 2)
    ]
    return [((index * 37) % 1009 - 500, text) for index, text in enumerate(texts)]


def brute_force_duplicate_positions(rows: list[tuple]) -> dict[int, set[int]]:
    """Return the word positions that deduplication should remove from each document."""
    removed = {doc_id: set() for doc_id, _ in rows}
    seen = set()
    paragraphs = {}
    for doc_id, text in sorted(rows):
        words, start = words_of(text), 0
        windows = [tuple(words[pos : pos + 50]) for pos in range(len(words) - 49)]
        for pos, window in enumerate(windows):
            removed[doc_id].update(range(pos, pos + 50) if window in seen else ())
        seen.update(windows)
        for line in map(words_of, (text or "").split("\n")):
            if line:
                paragraphs[doc_id, start, start + len(line)] = make_shingles(line, 5)
            start += len(line)
    adjacency = build_adjacency(
        paragraphs, lambda a, b: is_similar(paragraphs[a], paragraphs[b], 80)
    )
    for (doc_id, start, end), root in find_component_roots(adjacency).items():
        removed[doc_id].update(
            range(start, end) if root != (doc_id, start, end) else ()
        )
    return {
        doc_id: filter_long_runs(positions) for doc_id, positions in removed.items()
    }


def filter_long_runs(places: set[int]) -> set[int]:
    runs = groupby(enumerate(sorted(places)), lambda pair: pair[1] - pair[0])
    runs = [[pos for _, pos in run] for _, run in runs]
    return {pos for run in runs if len(run) >= 50 for pos in run}


@pytest.mark.parametrize(
    ("session", "block_rows"), [("harsh_spark", 1024), ("spark", 8)]
)
def test_removed_words_match_brute_force(request, session, block_rows):
    rows = make_test_documents()
    docs = documents(request.getfixturevalue(session), rows)
    result_df = deduplicate_substrings(docs, block_rows=block_rows)
    expected = brute_force_duplicate_positions(rows)
    actual = {row.doc_id: row for row in result_df.collect()}
    assert actual.keys() == expected.keys()
    for doc_id, text in rows:
        row, words = actual[doc_id], words_of(text)
        assert words_of(row.text) == [
            word for pos, word in enumerate(words) if pos not in expected[doc_id]
        ]
        removed_bytes = b" ".join(
            text.encode()[span.start : span.end] for span in row.removed
        )
        assert words_of(removed_bytes.decode()) == [
            words[pos] for pos in sorted(expected[doc_id])
        ]
        assert row.n_removed_words == len(expected[doc_id])
        assert expected[doc_id] or row.text == text


def test_deduplicates_known_examples_and_edge_case_rows(spark):
    # Every 50-word window of the near-duplicate differs, so only paragraph similarity detects it.
    paragraph = random_text(90, "paragraph")
    near_duplicate = re.sub(r"^((?:\S+ ){45})\S+", r"\1changed", paragraph)
    cases = [
        (1, f"{PASSAGE}\n{paragraph}", f"{PASSAGE}\n{paragraph}"),
        (1, f"{PASSAGE}\n{paragraph}", f"{PASSAGE}\n{paragraph}"),
        (2, f"ünï\n{near_duplicate}\ncode", "ünï\ncode"),
        (2, f"ünï\n{near_duplicate}\ncode", "ünï\ncode"),
        (2, random_text(200, "same id"), random_text(200, "same id")),
        (
            3,
            f" {random_text(20, 3)}  {PASSAGE.replace('a', 'A')} z ",
            f" {random_text(20, 3)} z ",
        ),
        (4, f"{PASSAGE}\nrest", "rest"),
        (5, f"{PASSAGE}\n", ""),
        (6, None, None),
        (None, PASSAGE, PASSAGE),
    ]
    docs = documents(spark, [case[:2] for case in cases])
    conflicting_df = docs.withColumns(
        {name: lit(7) for name in ("version", "row", "a.b", "removed")}
    )
    result_df = deduplicate_substrings(conflicting_df)
    assert result_df.columns == [*conflicting_df.columns, "n_removed_words"]
    assert bag(row[:5] for row in result_df.collect()) == bag(
        (case[0], case[2], 7, 7, 7) for case in cases
    )


def test_empty_table(spark):
    assert deduplicate_substrings(documents(spark, [])).collect() == []


@pytest.mark.parametrize("threshold", [0.3, 0.8, 0.95, 1.0])
def test_tuned_lsh_bands_meet_target_recall(threshold):
    banding = Banding.tuned(threshold, 0.998)
    assert 1 - (1 - threshold**banding.rows) ** banding.bands >= 0.998


def test_empirical_recall_at_similarity_threshold():
    # 49 words give 45 shingles. Replacing the middle word leaves a Jaccard similarity of 40/50.
    originals = [random_text(49, ("pair", n)).split() for n in range(5000)]
    modified = [[*words[:24], "changed", *words[25:]] for words in originals]
    original_keys, modified_keys = (
        Banding.tuned(0.8, 0.998).keys(
            WordBatch(pa.array(map(" ".join, texts))).shingle_sets(5)
        )
        for texts in (originals, modified)
    )
    assert (original_keys == modified_keys).any(axis=1).mean() >= 0.995


def test_removed_spans_report_detection_method_and_canonical_document(spark):
    short_paragraph = random_text(8, "short")
    rows = [
        (1, f"start {PASSAGE} end"),
        (2, short_paragraph),
        (3, f"{random_text(30, 3)} {PASSAGE}\n{short_paragraph}\nz"),
    ]
    result_rows = deduplicate_substrings(
        documents(spark, [*rows, (4, short_paragraph)])
    ).collect()
    (row,) = (row for row in result_rows if row.removed)
    assert row.text == f"{random_text(30, 3)}\nz"
    removed_spans = [
        (rows[2][1].encode()[span.start : span.end].decode(), *span[2:])
        for span in row.removed
    ]
    assert removed_spans == [
        (PASSAGE, "windows", None),
        (short_paragraph, "banding", 2),
    ]
