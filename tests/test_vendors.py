"""Tests for fuzzy matching against brute force, and vendor jobs against hand-computed results."""

import math
import random

import pytest
from pyspark.sql.functions import spark_partition_id
from tests.support import bag, create_df
from tillbook import schemas
from tillbook.loaders.catalog import load_sku_catalog
from tillbook.loaders.vendors import load_vendor_directory
from tillbook.operators import near_names
from tillbook.operators.joins import lookup_join
from tillbook.operators.near_names import blocking_keys, find_fuzzy_matches
from tillbook.plans.quality import check_books_constraints
from tillbook.plans.vendors import audit_vendor_directory, link_skus_to_vendors

NAME_SCHEMA = "name string, is_target boolean"

# Synthetic vendor data.
ENTRIES = [
    (1, "Acme", "tools"),
    (2, "ACME ", None),
    (3, "Acmé", None),
    (4, "Bolt & Co", "x" * 151),
    (5, "bolt & co", "bolts"),
    (6, "Z" * 50 + " ", None),
]
CATALOG = {
    "A": "ACME ",
    "B": "acme",
    "C": "Bolt+Co",
    "D": "Bolt &Co",
    "E": None,
    "F": " acme",
}
TABLES = {
    schemas.VENDOR_DIRECTORY: ENTRIES,
    schemas.SKUS: [{"sku": sku, "vendor_name": name} for sku, name in CATALOG.items()],
}


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def make_misspelt_names(count: int) -> list[tuple[str, bool]]:
    rng = random.Random(3)
    names = {"", "a", "abababababababab", "é😀 ab é😀 ba é😀"}
    while len(names) < count:
        name = rng.choice(sorted(names))
        pos = rng.randint(0, len(name))
        names.add(
            name[:pos] + rng.choice(["", *"abé😀 "]) + name[pos + rng.randint(0, 1) :]
        )
    return [(name, rng.random() < 0.8) for name in sorted(names)]


@pytest.mark.parametrize(
    "session, distance, end_characters",
    [("spark", 2, 32), ("harsh_spark", 2, 4), ("spark", 1, 2)],
)
def test_fuzzy_matches_equal_brute_force(request, session, distance, end_characters):
    names = make_misspelt_names(160)
    targets = [name for name, is_target in names if is_target]
    pairs = (
        (name, target, edit_distance(name, target))
        for name, _ in names
        for target in targets
    )
    names_df = create_df(request.getfixturevalue(session), NAME_SCHEMA, names)
    expected = bag(pair for pair in pairs if 0 < pair[2] <= distance)
    assert (
        expected
        and bag(find_fuzzy_matches(names_df, distance, end_characters)) == expected
    )


def test_common_suffix_does_not_skew_blocking_keys(spark):
    rng = random.Random(4)
    names = [
        ("".join(rng.choices("abcdefghij", k=8)) + " trading ltd", True)
        for _ in range(500)
    ]
    keys_df = blocking_keys(create_df(spark, NAME_SCHEMA, names), 2, 32).distinct()
    assert keys_df.groupBy("block").count().filter("count > 4").isEmpty()


def test_partitions_are_sized_by_key_count_not_input_bytes(spark, monkeypatch):
    rng, key_dfs = random.Random(5), []
    names = [("".join(rng.choices("abcdefghij", k=30)), True) for _ in range(1000)]

    def spy_blocking_keys(*args):
        key_dfs.append(blocking_keys(*args))
        return key_dfs[-1]

    monkeypatch.setattr(near_names, "blocking_keys", spy_blocking_keys)
    monkeypatch.setattr(near_names, "KEYS_PER_TASK", 20_000, raising=False)
    assert find_fuzzy_matches(create_df(spark, NAME_SCHEMA, names), 2).isEmpty()
    keys_per_partition = key_dfs[0].groupBy(spark_partition_id()).count().collect()
    assert max(count for _, count in keys_per_partition) < 2 * 20_000


@pytest.mark.parametrize("session", ["spark", "harsh_spark"])
def test_partitions_are_sized_by_pair_count_when_many_names_are_similar(
    request, session, monkeypatch
):
    names = [(f"{number:02d}", True) for number in range(100)]
    monkeypatch.setattr(near_names, "PAIRS_PER_TASK", 500, raising=False)
    pairs_df = find_fuzzy_matches(
        create_df(request.getfixturevalue(session), NAME_SCHEMA, names), 2
    )
    pairs_per_partition = pairs_df.rdd.glom().map(len).collect()
    assert sum(pairs_per_partition) == 100 * 99
    assert max(pairs_per_partition) < 2 * 500


def test_key_partition_count_is_preserved_without_broadcast_joins(
    harsh_spark, monkeypatch
):
    rng, joined_dfs = random.Random(6), []
    prefixes = ["".join(rng.choices("abcdefghij", k=29)) for _ in range(50)]
    names = [(prefix + suffix, True) for prefix in prefixes for suffix in "xy"]

    def spy_lookup_join(*args, **kwargs):
        joined_dfs.append(lookup_join(*args, **kwargs))
        return joined_dfs[-1]

    monkeypatch.setattr(near_names, "lookup_join", spy_lookup_join)
    monkeypatch.setattr(near_names, "KEYS_PER_TASK", 2_000)
    assert find_fuzzy_matches(
        create_df(harsh_spark, NAME_SCHEMA, names), 2
    ).count() == len(names)
    assert joined_dfs[0].rdd.getNumPartitions() >= len(names) * math.comb(30, 2) / 2_000


def test_vendor_audit_reports_listed_duplicate_and_missing_names(spark, inputs):
    assert bag(audit_vendor_directory(spark, inputs(TABLES))) == bag(
        [
            ("acme", "repeated", 1, 2, 2, False, 1, "acmé", 1),
            ("acmé", "listed", 3, 1, 0, False, 1, "acme", 1),
            (" acme", "missing", None, 0, 1, False, 2, "acme", 1),
            ("bolt & co", "repeated", 4, 2, 0, True, 0, None, None),
            ("bolt &co", "missing", None, 0, 1, False, 1, "bolt & co", 1),
            ("bolt+co", "missing", None, 0, 1, False, 0, None, None),
            ("z" * 50, "listed", 6, 1, 0, True, 0, None, None),
        ]
    )


def test_skus_are_linked_by_exact_then_normalized_then_fuzzy_match(spark, inputs):
    linked_df = link_skus_to_vendors(spark, inputs(TABLES)).select(
        "sku", "link", "vendor_id"
    )
    link_types = ["exact", "folded", "unknown", "suggested", "none", "suggested"]
    assert bag(linked_df) == bag(zip("ABCDEF", link_types, [2, 1, None, 4, None, 1]))


def test_linking_distributes_blocking_keys_across_partitions(
    spark, inputs, monkeypatch
):
    key_dfs = []

    def spy_blocking_keys(*args):
        key_dfs.append(blocking_keys(*args))
        return key_dfs[-1]

    monkeypatch.setattr(near_names, "blocking_keys", spy_blocking_keys)
    monkeypatch.setattr(near_names, "KEYS_PER_TASK", 100, raising=False)
    assert link_skus_to_vendors(spark, inputs(TABLES)).count() == len(CATALOG)
    assert key_dfs[0].rdd.getNumPartitions() >= key_dfs[0].count() / 100


def test_constraint_checks_include_sku_vendor_foreign_key(spark, inputs):
    assert bag(check_books_constraints(spark, inputs(TABLES))) == bag(
        [
            ("catalog", "vendor_name", "unknown", 3),
            ("vendor_directory", "vendor_name", "repeated", 2),
            ("vendor_directory", "vendor_name", "too_long", 1),
            ("vendor_directory", "description", "too_long", 1),
        ]
    )
