"""Tests for the physical plan properties that let the jobs scale."""

import re

import pytest

from tests.rows import at
from tests.support import bag
from tillbook.loaders.opening import open_books
from tillbook.plans.costs import (
    cost_at_order,
    inventory_without_cost,
    orders_without_cost,
)
from tillbook.plans.inbound import allocate_inbound_fees, inbound_unit_totals
from tillbook.plans.inventory import onhand_latest
from tillbook.plans.orders import localize_order_times
from tillbook.plans.profit import monthly_pl, monthly_pl_converted, sku_monthly_pl
from tillbook.plans.reconciliation import (
    match_orders_to_settlements,
    match_refunds_to_orders,
)
from tillbook.plans.settlement_feed import compress_expense_events, select_feed_window
from tillbook.schemas import FINANCIAL_FEED, LEDGER
from tillbook.sources.financial_feed import get_latest_pages
from tillbook.sources.tables import TableFolder


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_plan_field(plan, label):
    return " ".join(re.findall(rf"^{label}: (.*)$", plan, re.MULTILINE))


def test_sku_filter_is_pushed_down_to_parquet_scan(spark, dirty_folder, plan_of):
    pushed_filters = extract_plan_field(
        plan_of(sku_monthly_pl(spark, dirty_folder)), "PushedFilters"
    )
    assert pushed_filters.count("EqualTo(sku,") == 2


def test_read_period_prunes_data_outside_the_period(spark, sample_data, books_folder):
    source = TableFolder(spark, str(sample_data / "sf0.01"))
    snapshot = open_books(source, books_folder, [LEDGER]).snapshot()
    period_args = (LEDGER, at("2024-05-03 10:30"), at("2024-05-10 10:30"))
    week_df = snapshot.read_period(*period_args)
    assert bag(week_df) == bag(source.read_period(*period_args))

    scan = week_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert (
        0
        < scan.metrics().apply("numOutputRows").value()
        < source.read(LEDGER).count() / 5
    )


@pytest.mark.parametrize(
    "job, unused",
    [
        (orders_without_cost, "product_charges"),
        (inventory_without_cost, "case_pack"),
        (localize_order_times, "items_xml"),
        (select_feed_window, "shipment_events"),
        (compress_expense_events, "shipment_events"),
    ],
)
def test_unused_columns_are_pruned(spark, dirty_folder, plan_of, job, unused):
    read_schemas = extract_plan_field(plan_of(job(spark, dirty_folder)), "ReadSchema")
    assert read_schemas and unused not in read_schemas


def test_converted_report_scans_ledger_once(spark, dirty_folder, plan_of):
    read_schemas = extract_plan_field(
        plan_of(monthly_pl_converted(spark, dirty_folder)), "ReadSchema"
    )
    assert read_schemas.count("posted_dt") == 1


def test_costs_are_broadcast_only_below_size_threshold(
    spark, harsh_spark, dirty_folder, plan_of
):
    broadcast_plan, salted_plan = (
        plan_of(cost_at_order(session, dirty_folder))
        for session in (spark, harsh_spark)
    )
    assert "BroadcastHashJoin" in broadcast_plan and "_salt" not in broadcast_plan
    assert "Broadcast" not in salted_plan and re.search(
        r"hashpartitioning\(sku#\d+, _salt", salted_plan
    )


@pytest.mark.parametrize(
    "job",
    [
        monthly_pl,
        allocate_inbound_fees,
        select_feed_window,
        match_refunds_to_orders,
        onhand_latest,
    ],
)
def test_jobs_require_no_broadcast_cross_join_or_python_udf(
    harsh_spark, dirty_folder, plan_of, job
):
    assert not re.search(
        "Broadcast|Cartesian|Python", plan_of(job(harsh_spark, dirty_folder))
    )


def test_pages_are_filtered_before_deduplication(
    spark, harsh_spark, dirty_folder, plan_of
):
    for session in (spark, harsh_spark):
        plan = plan_of(
            get_latest_pages(TableFolder(session, dirty_folder).read(FINANCIAL_FEED))
        )
        above_join, _, below_join = plan.partition("LeftSemi")
        assert (
            "Aggregate" in above_join
            and "Aggregate" not in below_join.partition("Scan")[0]
        )


def test_documents_are_parsed_once_per_attempt(spark, dirty_folder, plan_of):
    assert plan_of(inbound_unit_totals(spark, dirty_folder)).count("from_json(") == 2
    assert (
        plan_of(match_orders_to_settlements(spark, dirty_folder)).count("from_xml(")
        == 1
    )
