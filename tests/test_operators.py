"""Tests for the skew-resistant operators against row-by-row Python reference implementations."""

import random
import statistics
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, spark_partition_id, when

from tests.support import bag, collect_as_dict, create_df
from tillbook.operators.components import connected_components
from tillbook.operators.costing import resolve_cost_overlaps
from tillbook.operators.frequent import find_frequent_items
from tillbook.operators.joins import join_on, lookup_join
from tillbook.operators.merge import with_surrogate_ids
from tillbook.operators.running import (
    with_range_bands,
    get_last_value_change,
    compute_exact_medians,
    with_running_aggregates,
)
from tillbook.operators.unions import union_by_name
from tillbook.schemas import CATALOG, SKU_COSTS, schema_ddl
from tillbook.sources.tables import open_tables


def make_skewed_rows(count=600):
    """Generate (id, key, time, value) rows, a third with one hot key. Key and value may be null."""
    rng = random.Random(7)
    keys = [None, *(f"k{n}" for n in range(40))]
    return [
        (
            n,
            "hot" if n % 3 == 0 else rng.choice(keys),
            rng.randrange(60),
            rng.choice([None, -2, 1, 1, 90]),
        )
        for n in range(count)
    ]


def group_rows_by_key(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(row)
    return groups


SCHEMA = "id bigint, key string, time int, value int"


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_join_matches_unsalted_join(harsh_spark, how, null_safe):
    facts_df = create_df(harsh_spark, SCHEMA, make_skewed_rows())
    lookup_df = create_df(
        harsh_spark,
        "key string, since int",
        [("hot", 10), ("hot", 40), ("k1", 0), (None, 5)],
    )
    join_options = {"condition": col("time") >= col("since"), "null_safe": null_safe}
    salted_df = lookup_join(
        facts_df, lookup_df, ["key"], how, spread_by=["id"], **join_options
    )
    assert bag(salted_df) == bag(
        join_on(facts_df, lookup_df, ["key"], how, **join_options)
    )


def test_salted_join_matches_int_and_bigint_keys(harsh_spark):
    facts_df = harsh_spark.range(100).withColumn("key", lit(7).cast("int"))
    lookup_df = harsh_spark.range(10).toDF("key")
    assert lookup_join(facts_df, lookup_df, ["key"], spread_by=["id"]).count() == 100


def test_salting_distributes_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    facts_df = session.range(30_000).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id"))
    )
    joined_df = lookup_join(
        facts_df, session.range(30_000).toDF("key"), ["key"], spread_by=["id"]
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 30_000 / 4


def test_running_aggregates_accumulate_across_bands(spark):
    rows = make_skewed_rows()
    value_col = col("value")
    result_df = with_running_aggregates(
        create_df(spark, SCHEMA, rows),
        ["key"],
        floor(col("time") / 7),
        ["time"],
        total=(F.sum, value_col),
        top=(F.max, value_col),
    )
    expected = []
    for group in group_rows_by_key(rows).values():
        non_null = [(time, value) for _, _, time, value in group if value is not None]
        for row_id, _, row_time, _ in group:
            window_values = [value for time, value in non_null if time <= row_time]
            total = sum(window_values) if window_values else None
            expected.append(
                (
                    row_id,
                    total,
                    max(window_values, default=None),
                    sum(value for _, value in non_null),
                )
            )
    assert bag(result_df.select("id", "total", "top", "total_overall")) == bag(expected)


def test_range_bands_split_hot_key_with_identical_timestamps(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    id_col = col("id")
    df = session.range(30_000).withColumns(
        {"key": when(id_col % 3 == 0, 0).otherwise(id_col), "time": lit(1)}
    )
    banded_df = with_range_bands(df, ["key"], ["time", "id"])
    assert (
        max(size for *_, size in banded_df.groupBy("band").count().collect())
        < 30_000 / 4
    )
    ranked_df = with_running_aggregates(
        banded_df, ["key"], col("band"), ["time", "id"], place=(F.sum, lit(1))
    )
    assert collect_as_dict(ranked_df, "id", "place") == {
        n: 1 if n % 3 else n // 3 + 1 for n in range(30_000)
    }


def test_medians_are_exact(spark):
    rows = make_skewed_rows()
    expected = []
    for key, group in group_rows_by_key(rows).items():
        values = [value for *_, value in group if value is not None]
        expected.append(
            (
                key,
                len(values),
                statistics.median_low(values),
                statistics.median_high(values),
            )
        )
    assert bag(
        compute_exact_medians(create_df(spark, SCHEMA, rows), ["key"], "value")
    ) == bag(expected)


def test_last_value_change_matches_sequential_replay(spark):
    rows = [row for row in make_skewed_rows() if row[3] is not None]
    last_change_by_key = {}
    for row in sorted(rows, key=lambda row: (row[2], row[0])):
        if row[1] not in last_change_by_key or last_change_by_key[row[1]][3] != row[3]:
            last_change_by_key[row[1]] = row
    bands = [floor(col("time") / width) for width in (7, 21)]
    result_df = get_last_value_change(
        create_df(spark, SCHEMA, rows + rows[::5]),
        ["key"],
        bands,
        ["time", "id"],
        "value",
    )
    assert bag(result_df) == bag(last_change_by_key.values())


def test_connected_components_handles_long_chains_and_large_stars(spark):
    rng = random.Random(3)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(400, 600)),
        (2000, 2000),
    ]
    edges += [(rng.randrange(700, 900), rng.randrange(700, 900)) for _ in range(120)]

    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert bag(connected_components(create_df(spark, "a int, b int", edges))) == bag(
        expected
    )


def test_surrogate_ids_are_unique_and_independent_of_partitioning(spark):
    df = spark.range(40_000).toDF("line")
    ids = collect_as_dict(with_surrogate_ids(df, ["line"], 100), "line", "id")
    assert len(set(ids.values())) == 40_000 and min(ids.values()) > 100
    assert (
        collect_as_dict(
            with_surrogate_ids(df.repartition(3), ["line"], 100), "line", "id"
        )
        == ids
    )


def test_overlapping_costs_resolve_to_latest_start_date(spark):
    rng = random.Random(5)
    days = [date(2025, 1, 1) + timedelta(n) for n in range(12)]
    costs = [
        (f"s{sku}", Decimal(rng.randrange(100)), start, rng.choice([None, *days]))
        for sku in range(30)
        for start in sorted(rng.sample(days, 4))
    ]
    expected = {
        (sku, day): amount
        for sku, amount, start, end in costs
        for day in days
        if start <= day <= (end or date.max)
    }
    periods = resolve_cost_overlaps(
        create_df(spark, schema_ddl(SKU_COSTS.columns), costs)
    ).collect()
    actual = [
        ((period.sku, day), period.cost)
        for period in periods
        for day in days
        if period.start_date <= day <= (period.end_date or date.max)
    ]
    assert sorted(actual) == sorted(expected.items())


def test_frequent_items_stay_within_error_bounds_when_sketch_overflows(spark):
    id_col = col("id")
    item_col = (
        when(id_col % 500 == 0, -1)
        .when(id_col % 1100 == 1, -2)
        .when(id_col % 3 == 0, -3)
        .otherwise(id_col)
    )
    df = spark.range(0, 400_000, 1, 70).select(item_col.alias("item"))
    exact_counts = collect_as_dict(
        df.filter("item < 0").groupBy("item").count(), "item", "count"
    )
    estimates = collect_as_dict(
        find_frequent_items(df, lit(1), col("item"), 0.0015), "item", "estimate"
    )
    assert estimates.keys() == {-1, -3}
    assert all(
        abs(estimates[item] - exact_counts[item]) <= 400_000 * 0.0005
        for item in estimates
    )


def test_union_of_copartitioned_inputs_aggregates_correctly_with_shuffle_reuse(
    harsh_spark, dirty_folder
):
    tables = open_tables(harsh_spark, dirty_folder)
    costs_df, catalog_df = (
        tables.read(table).select("sku") for table in (SKU_COSTS, CATALOG)
    )
    matched_df = costs_df.join(catalog_df, "sku", "left_semi")
    counts_df = (
        union_by_name([matched_df, catalog_df.groupBy("sku").count()])
        .groupBy("sku")
        .sum("count")
    )
    assert bag(
        row[:1] for row in union_by_name([matched_df, counts_df]).collect()
    ) == bag(matched_df) + bag(catalog_df)
