"""Tests for range joins on long cost histories and recosted periods, against brute-force loops."""

import random
from collections import Counter
from datetime import date, datetime, time, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from tests.rows import cost, day
from tests.support import bag, create_df
from tillbook import schemas
from tillbook.operators.costing import join_costs, get_recosted_periods
from tillbook.operators.periods import period_join

COST_SCHEMA = schemas.schema_ddl(schemas.SKU_COSTS.columns)
EVENT_SCHEMA = "id bigint, sku string, posted_dt timestamp_ntz"
DAYS = [day("1969-06-01") + timedelta(days=n) for n in range(10_000)]


@pytest.fixture(autouse=True)
def blocks_for_few_facts(monkeypatch):
    monkeypatch.setattr("tillbook.operators.periods.PREPARATION_BYTES", 0)


def is_valid(posted, start, end, bounds):
    if posted is None:
        return False
    if bounds == "closed":
        return start <= posted.date() <= (end or date.max)
    has_ended = end and datetime.combine(end, time.min) <= posted
    return datetime.combine(start, time.min) < posted and not has_ended


def make_cost_history(rng, sku, row_count, lengths, days=400):
    """Yield cost rows with durations in days sampled from `lengths`; None means open-ended."""
    for start in rng.sample(DAYS[20:days], row_count):
        length = rng.choice(lengths)
        end = None if length is None else start + timedelta(days=length)
        yield sku, Decimal(rng.randint(1, 3)), start, end


@pytest.mark.parametrize(
    "how, bounds", [("inner", "strict"), ("left", "closed"), ("left_anti", "strict")]
)
def test_join_on_long_cost_histories_matches_nested_loop_join(
    spark, harsh_spark, how, bounds
):
    rng = random.Random(4)
    costs = [
        *make_cost_history(rng, "mixed", 150, [-9, 0, 1, 2, 5, 60]),
        *make_cost_history(rng, "open", 50, [None]),
        *make_cost_history(rng, "backwards", 50, [-3]),
        *make_cost_history(rng, "endless", 80, [0, 1]),
        *make_cost_history(rng, "short", 3, [30, None]),
        ("endless", Decimal(7), date.min, DAYS[10]),
        ("endless", Decimal(8), DAYS[410], date.max),
    ]
    skus = ["mixed", "open", "backwards", "endless", "short", "unknown", None]
    timestamps = [
        datetime.combine(d, time(hour)) for d in DAYS[:480] for hour in (0, 13)
    ]
    posted_times = [
        None,
        datetime(1800, 1, 1),
        datetime(2200, 1, 1),
        *rng.sample(timestamps, 300),
    ]
    events = [
        (n, sku, timestamp) for n, timestamp in enumerate(posted_times) for sku in skus
    ]
    events += events[::50]

    expected = []
    for event in events:
        sku_costs = (row[1:] for row in costs if row[0] == event[1])
        matches = [row for row in sku_costs if is_valid(event[2], *row[1:], bounds)]
        right_rows = {
            "inner": matches,
            "left": matches or [(None,) * 3],
            "left_anti": [] if matches else [()],
        }
        expected += [event + row for row in right_rows[how]]
    session = harsh_spark if how == "left" else spark
    result_df = join_costs(
        create_df(session, EVENT_SCHEMA, events),
        create_df(session, COST_SCHEMA, costs),
        how,
        bounds,
    )
    assert "_block" in result_df._jdf.queryExecution().optimizedPlan().toString()
    assert bag(result_df) == bag(expected)


def test_period_join_generates_few_candidate_pairs_per_fact(spark):
    daily_costs = [("A", Decimal(1), d, d) for d in DAYS[1:-1]]
    boundary_costs = [
        ("A", Decimal(1), date.min, DAYS[0]),
        ("A", Decimal(1), DAYS[-1], None),
    ]
    facts_df = create_df(spark, "sku string, day date", [("A", d) for d in DAYS])
    periods_df = create_df(spark, COST_SCHEMA, daily_costs + boundary_costs)
    always_true = lit(True)
    candidates_df = period_join(
        facts_df,
        periods_df,
        ["sku"],
        day=col("day"),
        condition=always_true,
        spread_by=["day"],
    )
    assert len(DAYS) <= candidates_df.count() < 3 * len(DAYS)


def collect_recosted_periods(spark, before, after):
    before, after = Counter(before), Counter(after)
    changes = [(*row, -1) for row in before - after] + [
        (*row, 1) for row in after - before
    ]
    periods_df = get_recosted_periods(
        create_df(spark, f"{COST_SCHEMA}, sign int", changes)
    )
    return {sku: tuple(period) for sku, *period in periods_df.collect()}


def test_closing_a_cost_period_recosts_only_from_its_end_date(spark):
    before = [cost(sku, 1, "1970-01-01") for sku in "ABC"]
    after = [
        cost("A", 1, "1970-01-01", "2025-02-28"),
        cost("A", 4, "2025-03-01"),
        *before[1:],
        cost("B", 2, "2024-05-01", "2024-05-31"),
        cost("C", 2, "2024-05-01", "2024-04-01"),
    ]
    assert collect_recosted_periods(spark, before, after) == {
        "A": (day("2025-02-28"), None),
        "B": (day("2024-05-01"), day("2024-05-31")),
    }


def test_costs_are_unchanged_outside_recosted_period(spark):
    rng, histories = random.Random(5), {}
    for sku in map(str, range(300)):
        rows = [
            row
            for _ in range(4)
            for row in make_cost_history(rng, sku, 1, [-1, 0, 1, 3, None], 26)
        ]
        histories[sku] = [set(rng.sample(rows, rng.randint(0, 4))) for _ in range(2)]
    periods = collect_recosted_periods(
        spark, *(set().union(*version) for version in zip(*histories.values()))
    )

    timestamps = [
        datetime.combine(d, time(hour)) for d in DAYS[18:32] for hour in (0, 13)
    ]
    for sku, versions in histories.items():
        for timestamp in timestamps:
            old_costs, new_costs = (
                [row[1] for row in version if is_valid(timestamp, *row[2:], "strict")]
                for version in versions
            )
            if (len(old_costs), sum(old_costs)) != (len(new_costs), sum(new_costs)):
                assert is_valid(timestamp, *periods[sku], "closed")
