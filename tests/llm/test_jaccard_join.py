from itertools import combinations

import numpy as np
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
from tillbook.llm.jaccard_join import jaccard_components
from tillbook.llm.rare_shingles import build_blocking_keys
from tillbook.llm.rtree import CountRTree, build_count_vectors
from tillbook.llm.similarity import Similarity
from tillbook.llm.words import WordBatch


def make_test_documents() -> list[tuple]:
    texts = [
        None,
        "",
        " \n",
        "One two",
        "ONE\ttwo ",
        "two one",
        "É",
        "é",
        "a b c d",
        "a\x00",
        "a",
    ]
    texts += [
        "x y z w " * 3,
        "x y z w " * 50,
        random_text(30_000, 1),
        replace_random_words(random_text(30_000, 1), 300, 1),
    ]
    threshold_words = random_text(23, "tie").split()
    texts += [" ".join(threshold_words[:size]) for size in (23, 20, 17)]
    texts += [
        replace_random_words(random_text(150, "group"), n % 5, n) for n in range(60)
    ]
    texts += [
        f"{random_text(200, 'quoted')} {random_text(10 + n, n)}" for n in range(20)
    ]
    texts += [random_text(20 + 7 * n, ("single", n)) for n in range(20)]
    chain_text = random_text(120, "chain")
    for step in range(15):
        texts.append(chain_text := replace_random_words(chain_text, 2, step))
    rows = [((index * 37) % 1009 - 500, text) for index, text in enumerate(texts)]
    return [
        *rows,
        rows[20],
        (None, texts[20]),
        (2**63 - 1, texts[20]),
        (-(2**63), texts[3]),
    ]


def brute_force_clusters(rows: list[tuple], width: int, percent: int) -> list[tuple]:
    shingles = {
        doc_id: make_shingles(words_of(text), width)
        for doc_id, text in rows
        if doc_id is not None
    }
    adjacency = build_adjacency(
        shingles, lambda a, b: is_similar(shingles[a], shingles[b], percent)
    )
    roots = find_component_roots(adjacency)
    return [
        (doc_id, len(shingles[doc_id]), roots[doc_id], len(adjacency[doc_id]))
        for doc_id in shingles
    ]


@pytest.mark.parametrize(
    ("session", "sizes"),
    [("spark", {}), ("harsh_spark", {"block_rows": 16, "bucket_shingles": 200})],
)
def test_components_and_edge_counts_match_brute_force(request, session, sizes):
    rows = make_test_documents()
    docs = documents(request.getfixturevalue(session), rows)
    docs_with_name_collisions = docs.withColumns(
        {"node": lit(1), "component_id": lit("?")}
    )
    result = jaccard_components(
        docs_with_name_collisions,
        shingle_words=4,
        threshold=0.85,
        count_links=True,
        **sizes,
    )
    assert bag(result) == bag(brute_force_clusters(rows, 4, 85))


def test_groups_larger_than_block_size_preserve_connectivity(spark):
    rows = make_test_documents()
    result = jaccard_components(documents(spark, rows), block_rows=8)
    assert bag(result) == bag(row[:3] for row in brute_force_clusters(rows, 5, 80))


def test_distinct_texts_with_same_id_produce_separate_rows(spark):
    text_a = random_text(104, "one")
    text_b = random_text(204, "other")
    rows = [(1, f"{text_a} more"), (2, text_a), (2, text_b), (3, f"{text_b} more")]
    expected = [(1, 101, 1), (2, 100, 1), (2, 200, 2), (3, 201, 2)]
    assert bag(jaccard_components(documents(spark, rows))) == bag(expected)


def test_empty_table(spark):
    assert jaccard_components(documents(spark, []), count_links=True).collect() == []


def test_passage_shared_by_all_texts_produces_no_blocking_keys(spark):
    rows = [(n, f"{random_text(74, 'quoted')} {random_text(30, n)}") for n in range(50)]
    texts = documents(spark, rows).toDF("owner", "text")
    sizes = texts.select("owner", lit(100).alias("n_shingles"), lit(1).alias("copies"))
    assert build_blocking_keys(texts, sizes, Similarity(5, 0.8)).collect() == []


def test_rtree_returns_exactly_the_pairs_passing_similarity_bound():
    texts = [
        replace_random_words(random_text(100, n % 40), n % 3, n) for n in range(200)
    ]
    similarity = Similarity(4, 0.85)
    cells = np.arange(200) // 120
    vectors = build_count_vectors(WordBatch(pa.array(texts)).shingle_sets(4), 32)
    expected = {
        (a, b)
        for a, b in combinations(range(200), 2)
        if cells[a] == cells[b]
        and similarity.is_reached(
            np.minimum(vectors[a], vectors[b]).sum(), vectors[[a, b]].sum()
        )
    }
    candidates = CountRTree(vectors, cells).surviving_pairs(similarity)
    pairs = [tuple(sorted(pair)) for pair in zip(*candidates)]
    assert sorted(pairs) == sorted(expected) and 0 < len(pairs) < 200


def test_large_near_duplicate_cluster_needs_few_blocking_keys_per_text(spark):
    original = random_text(404, "original")
    texts = documents(
        spark, [(n, replace_random_words(original, 3, n)) for n in range(2500)]
    )
    texts = texts.toDF("owner", "text")
    sizes = texts.select("owner", lit(400).alias("n_shingles"), lit(1).alias("copies"))
    keys = build_blocking_keys(texts, sizes, Similarity(5, 0.8), bucket_shingles=50_000)
    assert 2500 <= keys.count() < 2 * 2500
