"""Tests that sketch-based estimates stay within their documented error bounds."""

import math

import pytest

from tests.support import run_sql
from tillbook.functions.ledger_sql import GROSS_SALES, IS_SALE
from tillbook.plans.estimates import (
    QUANTILES,
    approx_best_sellers,
    approx_order_counts,
    approx_order_value_quantiles,
)

DATED_EVENTS_SQL = "FROM financial_shipment_events WHERE posted_dt IS NOT NULL"


@pytest.fixture(params=["sample", "dirty"])
def folder(request, sample_data, dirty_folder):
    return str(sample_data / "sf0.1") if request.param == "sample" else dirty_folder


def test_order_counts(spark, folder):
    _, exact_rows = run_sql(
        folder,
        f"""SELECT period, count(*), count(DISTINCT source_order_id) FROM (
            SELECT *, unnest([strftime(posted_dt, '%Y-%m'), year(posted_dt)::TEXT, 'all']) AS period
            {DATED_EVENTS_SQL} AND source_order_id <> 'NO_ORDER'
        ) GROUP BY period""",
    )
    approx_rows = sorted(approx_order_counts(spark, folder).collect())
    for (*actual, estimate), (*expected, order_count) in zip(
        approx_rows, sorted(exact_rows), strict=True
    ):
        assert actual == expected
        assert estimate == pytest.approx(order_count, rel=0.05, abs=2)


def test_order_value_quantiles(spark, folder):
    _, exact_rows = run_sql(
        folder,
        f"""SELECT month, list(value ORDER BY value) FROM (
            SELECT strftime(min(posted_dt), '%Y-%m') AS month, sum({GROSS_SALES}) AS value
            {DATED_EVENTS_SQL} AND {IS_SALE} GROUP BY source_order_id
        ) GROUP BY month""",
    )
    approx_rows = approx_order_value_quantiles(spark, folder).collect()
    for row, (month, values) in zip(
        sorted(approx_rows), sorted(exact_rows), strict=True
    ):
        assert (row.month, row.order_count) == (month, len(values))
        for name, quantile in QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.005) * len(values)), 1)
            assert (
                row[name]
                in values[min_rank - 1 : math.ceil((quantile + 0.005) * len(values))]
            )


def test_best_sellers(spark, folder):
    _, exact_rows = run_sql(
        folder,
        f"""SELECT year(posted_dt) AS y, sku, count(*), sum(count(*)) OVER (PARTITION BY y)
        {DATED_EVENTS_SQL} AND {IS_SALE} GROUP BY y, sku""",
    )
    best_sellers = {
        (row.year, row.sku): row for row in approx_best_sellers(spark, folder).collect()
    }
    for year, sku, event_count, year_events in exact_rows:
        row = best_sellers.pop((year, sku), None)
        if row is None:
            assert event_count < 0.002 * year_events
        else:
            assert event_count >= 0.001 * year_events and row.year_events == year_events
            assert abs(row.event_estimate - event_count) <= 0.001 * year_events
    assert not best_sellers
