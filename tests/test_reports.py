"""Tests for reports, using datasets small enough to verify by hand."""

from decimal import Decimal

import pytest

from tests.rows import EMPTY_TABLES, at, cost, event, stock_record
from tests.support import bag, collect_as_dict, write_tables
from tillbook import schemas
from tillbook.plans.buying import new_buy, sku_pl_180d
from tillbook.plans.costs import (
    cost_at_order,
    missing_cost_causes,
    orders_without_cost,
    skus_without_cost,
)
from tillbook.plans.expenses import monthly_expenses, salary_list, tax_expenses
from tillbook.plans.inventory import stockout_spells
from tillbook.plans.orders import order_feed_summary, order_item_lines
from tillbook.plans.profit import month_end_close, monthly_pl, sku_pl_monthly
from tillbook.plans.reconciliation import match_refunds_to_orders
from tillbook.plans.sales import sales_daily_rolling
from tillbook.plans.skus import sku_order_lines
from tillbook.sources.tables import open_tables


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Write tables with one SKU whose cost rises from 2 to 3 in mid-June and one with no cost."""

    def make_expense(expense_id, expense_type, total):
        return (
            expense_id,
            "shop",
            at("2024-06-05"),
            expense_type,
            None,
            Decimal(total),
        )

    tables = {
        schemas.SKU_COSTS: [
            cost("A", 2, "1970-01-01", "2024-06-14"),
            cost("A", 3, "2024-06-15"),
        ],
        schemas.LEDGER: [
            event(1, "A", "2024-06-10", quantity=2, product_charges=20, fba_fees=-4),
            event(2, "A", "2024-06-14 12:00", order="o2", product_charges=10),
            event(3, "A", "2024-06-15", order="o3", product_charges=10),
            event(4, "A", "2024-06-20", "REFUND ", product_charges=-10, selling_fees=1),
            event(5, "B", "2024-06-21", order="o4", product_charges=7),
            event(6, "A", None, "Refund", quantity=2),
        ],
        schemas.EXPENSES: [
            make_expense(1, "rent ", -100),
            make_expense(2, "Tools", -10),
            make_expense(3, None, -1),
        ],
        schemas.EXPENSE_EVENTS: [
            (1, 1, at("2024-06-01"), "Storage", None, Decimal(-5), "USD")
        ],
        schemas.INVENTORY_FEED: [
            stock_record(record_id, f"2025-07-0{record_id}", "A", quantity)
            for record_id, quantity in enumerate([0, 0, 4, 0], start=1)
        ],
    }
    return write_tables(tmp_path_factory.mktemp("shop"), EMPTY_TABLES | tables)


def test_monthly_pl_excludes_sales_without_cost_and_expenses_without_type(spark, shop):
    assert monthly_pl(spark, shop).collect() == [
        ("2024", "06", 1, 3, 10, -3, -1, -10, -100, -104)
    ]


def test_closed_bounds_include_sales_on_cost_boundary_dates(spark, shop):
    closed_df = monthly_pl(spark, shop, bounds="closed")
    assert closed_df.select("order_count", "product_sales", "cogs").collect() == [
        (3, 30, -6)
    ]
    with pytest.raises(ValueError, match="bounds"):
        monthly_pl(spark, shop, bounds="open")


def test_month_end_close_counts_each_record_once(spark, shop):
    assert month_end_close(spark, shop).collect() == [
        (None, 1, 0, 0, 0, 0, 0, 0, 0),
        ("2024-06", 1, 37, -3, -6, -5, -100, -11, -88),
    ]


def test_missing_costs_are_counted_by_cause(spark, shop):
    causes = collect_as_dict(missing_cost_causes(spark, shop), "cause", "event_count")
    assert causes == {"boundary": 2, "no_history": 1, "undated": 1}


def test_refunds_are_matched_to_orders(spark, shop):
    matched_df = match_refunds_to_orders(spark, shop).drop("source_order_id", "sku")
    assert bag(matched_df) == bag([(4, 1, 10, True), (6, None, None, True)])


def test_stockout_ends_at_next_in_stock_poll(spark, shop):
    stockouts_df = stockout_spells(spark, shop).select(
        "started_at", "duration_seconds", "poll_count"
    )
    assert bag(stockouts_df) == bag(
        [(at("2025-07-01"), 2 * 86400, 2), (at("2025-07-04"), None, 1)]
    )


def test_every_event_is_either_costed_or_listed_as_missing(spark, dirty_folder):
    costed_ids, missing_cost_ids = (
        {row.id for row in job(spark, dirty_folder).collect()}
        for job in (cost_at_order, orders_without_cost)
    )
    assert costed_ids.isdisjoint(missing_cost_ids)
    assert (
        len(costed_ids | missing_cost_ids)
        == open_tables(spark, dirty_folder).read(schemas.LEDGER).count()
    )


@pytest.mark.parametrize("job", [order_feed_summary, order_item_lines])
def test_malformed_orders_are_written_to_rejects(spark, tmp_path, books_folder, job):
    # The first order's purchase date and the second order's XML are intentionally malformed.
    polled_at = at("2025-06-30")
    orders = [
        (1, polled_at, "o1", "pending"),
        (2, polled_at, "o2", "2025-06-29T00:00:00Z", *[None] * 5, "<OrderItems><Ord"),
        (3, polled_at, "o3", "2025-06-29T00:00:00Z"),
    ]
    job(spark, write_tables(tmp_path, {schemas.ORDER_FEED: orders}), books=books_folder)
    assert collect_as_dict(
        open_tables(spark, books_folder).read(schemas.REJECTS), "record", "reason"
    ) == {
        '{"record_id":1}': "unreadable_purchase_date",
        '{"record_id":2}': "unreadable_items",
    }


@pytest.mark.parametrize(
    "job, order",
    [
        (monthly_pl, "year, month"),
        (sku_pl_monthly, "year, month, net_income"),
        (sku_pl_180d, "contrib_margin"),
        (new_buy, "contrib_margin"),
        (sales_daily_rolling, "-unix_date(posted)"),
        (sku_order_lines, "order_datetime"),
        (skus_without_cost, "sku"),
        (monthly_expenses, "type, description"),
        (salary_list, "expense_datetime"),
        (tax_expenses, "month, amount"),
    ],
)
def test_reports_are_sorted_with_nulls_first(spark, dirty_folder, job, order):
    sort_keys = job(spark, dirty_folder).selectExpr(*order.split(", ")).collect()
    assert len(sort_keys) > 2
    assert sort_keys == sorted(
        sort_keys, key=lambda row: [(value is not None, value) for value in row]
    )
