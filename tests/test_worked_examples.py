"""Test jobs on small datasets against hand-computed results, independent of the reference SQL."""

import json
from decimal import Decimal

import pytest

from tests.rows import (
    EMPTY_TABLES,
    at,
    cost,
    day,
    event,
    group,
    page,
    sale,
    shipment_record,
    stock_record,
)
from tests.support import bag, collect_as_dict, write_tables
from tillbook import schemas
from tillbook.loaders.financial import load_financial_events
from tillbook.loaders.inbound import load_inbound_items
from tillbook.loaders.placeholders import ensure_skus
from tillbook.plans import (
    buying,
    costs,
    events,
    expenses,
    inbound,
    inventory,
    profit,
    quality,
    reconciliation,
    sales,
    settlement_feed,
    stock_roll,
)
from tillbook.streaming.feeds import stream_financial_events


def entries(**amounts):
    return [
        {"type": kind, "amount": Decimal(n), "currency": "USD"}
        for kind, n in amounts.items()
    ]


def product(sku, vendor, stock=None, pack=None):
    return {
        "sku": sku,
        "vendor_name": vendor,
        "active_source": {"active": True},
        "case_pack": pack and {"pack_size": pack},
        "realtime_inventory": stock
        and {"quantity_instock": 1, "quantity_total": stock},
    }


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Write sample tables for four SKUs.

    A's cost rises from 2 to 3, B was sold and refunded, C was first sold today, and D has no cost.
    """
    tables = {
        schemas.SKUS: [
            product("A", "V", stock=2, pack=3),
            product("B", "V"),
            product("C", None),
            product("D", None, stock=4),
        ],
        schemas.SKU_COSTS: [
            cost("A", 2, "1970-01-01", "2025-06-19"),
            cost("A", 3, "2025-06-20"),
            cost("B", 1, "1970-01-01"),
            cost("C", 1, "1970-01-01"),
        ],
        schemas.LEDGER: [
            event(
                1, "A", "2025-06-16 09:00", quantity=9, product_charges=90, fba_fees=-9
            ),
            event(
                2, "A", "2025-06-23 09:00", order="o2", quantity=9, product_charges=81
            ),
            event(
                3,
                "B",
                "2025-06-01 02:00",
                order="o3",
                product_charges=5,
                selling_fees=-1,
            ),
            event(4, "B", "2025-06-23 10:00", "Refund", order="o3", product_charges=-5),
            event(5, "C", "2025-06-30 08:00", order="o4", product_charges=5),
        ],
        schemas.ONHAND_REPORTS: [
            ("A", day("2025-06-23"), "shop", "New", 18),
            ("A", day("2025-06-23"), "shop", "New", 18),
            ("A", day("2025-06-23"), "shop", "Used", 9),
            ("A", day("2025-06-16"), "shop", "New", 30),
            ("B", day("2025-06-16"), "shop", "New", 1),
        ],
        schemas.INBOUND_FEED: [
            shipment_record(1, "2025-06-10", "SHIPPED", "A", shipped=12),
            shipment_record(
                2, "2025-06-12 12:00", "RECEIVING", "A", shipped=12, received=2
            ),
            shipment_record(3, "2025-06-16", "RECEIVING", "A", shipped=12, received=11),
            shipment_record(4, "2025-06-19", "CLOSED", "A", shipped=12, received=9),
        ],
        schemas.EXPENSES: [
            (1, "shop", at("2025-06-01 01:00"), "Rent", None, Decimal(-5)),
            (2, "shop", at("2025-06-16 12:00"), "Tools", None, Decimal(-3)),
            (3, "shop", at("2025-06-16 13:00"), "TOOLS ", None, Decimal(3)),
        ],
        schemas.EXPENSE_EVENTS: [
            (1, 1, at("2025-06-16 12:00"), "rent", None, Decimal(5), "USD")
        ],
        schemas.GROUPS: [
            group(1, "Open", "2025-06-01", 171),
            group(2, "Open", "2025-06-15", 4),
        ],
    }
    return write_tables(tmp_path_factory.mktemp("worked"), EMPTY_TABLES | tables)


def test_velocity_and_weeks_of_cover_with_two_conditions_and_zero_divisors(spark, shop):
    columns = (
        "sku",
        "condition_name",
        "weekly_velocity",
        "woc",
        "unit_count",
        "contrib_margin",
    )
    assert bag(buying.sku_pl_180d(spark, shop).select(*columns)) == bag(
        [
            ("A", "New", 9.0, 2.0, 18, 117),
            ("A", "Used", 9.0, 1.0, 18, 117),
            ("B", "N/A", 0.0, None, 0, -1),
            ("C", "N/A", None, None, 1, 4),
        ]
    )


def test_buying_report_has_one_row_per_cost_and_condition(harsh_spark, shop):
    report_df = buying.new_buy(harsh_spark, shop).filter("sku != 'C'")
    assert bag(
        report_df.select("sku", "cost", "value", "woc", "contrib_margin")
    ) == bag(
        [
            ("A", 2, 36, 18 / 0.35, 63),
            ("A", 2, 18, 9 / 0.35, 63),
            ("A", 3, 54, 18 / 0.35, 54),
            ("A", 3, 27, 9 / 0.35, 54),
            ("B", 1, 0, None, -1),
        ]
    )


def test_reorder_plan_rounds_up_to_whole_cases(spark, shop):
    expected = [("A", "V", 18, 2, 4, 3, 2, 18), ("C", None, 1, 0, 1, 1, 1, 1)]
    assert bag(buying.reorder_plan(spark, shop)) == bag(expected)


def test_inventory_valuation_groups_by_vendor(spark, shop):
    expected = [("V", 1, 2, 6, 3, 0), ("Unknown", 1, 4, 0, 0, 4)]
    assert bag(inventory.inventory_valuation(spark, shop)) == bag(expected)


def test_vendors_are_ranked_by_margin(spark, shop):
    expected = [
        (2025, "V", 2, 3, 171, -10, -45, 116, 1),
        (2025, "Unknown", 1, 1, 5, 0, -1, 4, 2),
    ]
    assert bag(profit.vendor_profitability(spark, shop)) == bag(expected)


def test_rolling_daily_sales_and_top_sales_days(spark, shop):
    rolling = (
        sales.sales_daily_rolling(spark, shop)
        .select("sales", "sum_7", "avg_30")
        .collect()
    )
    assert rolling == [(5, 176, 44), (76, 171, 57), (90, 95, 47.5), (5, 5, 5)]
    assert sales.top_sales_days(spark, shop, count=3).collect() == [
        (1, day("2025-06-16"), 90),
        (2, day("2025-06-23"), 76),
        (3, day("2025-06-30"), 5),
    ]


def test_tax_expenses_keeps_zero_totals_only_when_offset_across_tables(spark, shop):
    assert bag(expenses.tax_expenses(spark, shop, year=2025)) == bag([(6, "rent", 0)])


def test_western_time_zone_shifts_month_start_sale_to_previous_month(harsh_spark, shop):
    def get_monthly_totals(**options):
        report_df = profit.sku_pl_monthly(harsh_spark, shop, **options).filter(
            "sku = 'B'"
        )
        return bag(report_df.select("month", "unit_count", "net_income"))

    zone_options = {"zone": "America/New_York"}
    assert get_monthly_totals() == bag([("06", 2, -1)])
    assert get_monthly_totals(**zone_options) == bag([("05", 1, 3), ("06", 1, -4)])
    tax_expenses_df = expenses.tax_expenses(
        harsh_spark, shop, year=2025, **zone_options
    )
    assert collect_as_dict(tax_expenses_df, "month", "amount") == {5: -5, 6: 5}
    earliest_row = sales.sales_daily_rolling(
        harsh_spark, shop, **zone_options
    ).collect()[-1]
    assert earliest_row.posted == day("2025-05-31")


def test_daily_journal_groups_by_local_date(harsh_spark, shop):
    assert profit.local_daily_journal(harsh_spark, shop).collect() == [
        (day("2025-05-31"), 0, 5, 0, -1, -1, 0, -5, -2, -2),
        (day("2025-06-16"), 0, 90, 0, -9, -18, 5, 0, 68, 68),
        (day("2025-06-23"), 0, 76, 0, 0, -26, 0, 0, 50, 118),
        (day("2025-06-30"), 0, 5, 0, 0, -1, 0, 0, 4, 122),
    ]


def test_reconciles_stock_between_consecutive_snapshots(spark, shop):
    expected = ("A", day("2025-06-16"), day("2025-06-23"), 30, 7, 9, 0, 27, -1)
    assert bag(stock_roll.reconcile_stock(spark, shop)) == bag([expected])


def test_inbound_shortages_and_lead_times(spark, shop):
    assert bag(inbound.inbound_shortages(spark, shop)) == bag(
        [("s1", "A", 12, 9, 3, 6)]
    )
    assert bag(inbound.inbound_lead_times(spark, shop)) == bag(
        [("East", 1, 0, 60.0, 60.0, 60.0)]
    )


def test_settlement_balances_when_rows_sum_to_total(spark, shop):
    expected = [(1, 171, 166, 5, 0, 0, True), (2, 4, 0, 0, 4, 0, False)]
    assert bag(reconciliation.reconcile_settlements(spark, shop)) == bag(expected)


def test_currency_conversion_uses_latest_valid_rate_and_rounds_once(spark, inputs):
    def make_sale_event(event_id, posted, currency):
        amounts = {"product_charges": "0.01", "fba_fees": "-0.01"}
        return event(event_id, "A", posted, **amounts) | {"currency_code": currency}

    exchange_rates = [
        (5, day("2024-01-02"), "EUR", Decimal("1.25")),
        (4, day("2024-01-02"), "EUR", Decimal(9)),
        (9, day("2024-01-01"), "EUR", Decimal(9)),
        (6, day("2024-06-01"), "EUR", Decimal(0)),
        (7, day("2024-06-01"), "USD", Decimal(9)),
        (8, day("2024-06-21"), "CAD", Decimal(9)),
    ]
    tables = {
        schemas.SKU_COSTS: [cost("A", 1, "1970-01-01"), cost("A", 2, "2024-06-15")],
        schemas.LEDGER: [
            make_sale_event(1, "2024-06-10", "EUR"),
            make_sale_event(2, "2024-06-11", "EUR"),
            make_sale_event(3, "2024-06-12", "USD"),
            make_sale_event(4, "2024-06-20", "CAD"),
        ],
        schemas.EXCHANGE_RATES: exchange_rates,
    }
    expected = ("2024", "06", 1, 5, 1, Decimal("0.04"), Decimal("-0.04"), -3, 0, 0, -3)
    assert bag(profit.monthly_pl_converted(spark, inputs(tables))) == bag([expected])


def test_cost_history_audit_and_fee_outliers(spark, inputs):
    fees = [*[-2] * 8, -3, -7]
    tables = {
        schemas.SKU_COSTS: [
            cost("A", 1, "2024-01-01", "2024-01-10"),
            cost("A", 1, "2024-01-10", "2024-01-20"),
            cost("A", 1, "2024-01-21", "2024-01-22"),
            cost("A", 1, "2024-01-26", "2024-01-25"),
        ],
        schemas.LEDGER: [
            event(n, "A", None, fba_fees=fee) for n, fee in enumerate(fees)
        ],
    }
    input_dir = inputs(tables)
    audit_df = costs.audit_cost_history(spark, input_dir)
    assert bag(audit_df.selectExpr("day(start_date)", "problem", "gap_days")) == bag(
        [
            (10, "overlap", None),
            (26, "gap", 3),
            (26, "inverted", None),
            (26, "no_open_row", None),
        ]
    )
    assert bag(events.fba_fee_outliers(spark, input_dir)) == bag([(9, "A", 7, 2, 5)])


def test_fee_classification_depends_on_event_list(spark, inputs):
    item = {
        "charges": entries(Principal=100, Mystery=20, Tax=8, ReturnShipping=4),
        "fees": entries(
            FBAWeight=-1, Commission=-10, RefundCommission=-30, ShippingChargeback=-5
        ),
        "promotions": entries(Coupon=-2),
        "taxes_withheld": entries(Tax=-8),
    }
    records = [{"item_list": [item]}]
    feed_page = page(1, "g1", *records) | {
        "refund_events": records,
        "chargeback_events": records,
    }
    input_dir = inputs({schemas.FINANCIAL_FEED: [feed_page, feed_page]})
    columns = "product_charges shipping_charges marketplace_facilitator_tax selling_fees fba_fees"
    classified_df = settlement_feed.classify_feed_items(spark, input_dir)
    assert bag(
        classified_df.select("event_list", *columns.split(), "other_fees", "total")
    ) == bag(
        [
            ("shipment_events", 124, 0, -8, -10, -1, -35, 76),
            ("refund_events", 120, 4, -8, -40, -6, 0, 76),
            ("chargeback_events", 120, 4, 0, -40, -6, 0, 84),
        ]
    )
    fees_df = settlement_feed.fee_type_summary(spark, input_dir).filter(
        "type = 'RefundCommission'"
    )
    assert bag(fees_df.select("event_list", "known", "entry_count", "amount")) == bag(
        (f"{name}_events", name != "shipment", 1, -30)
        for name in ("shipment", "refund", "chargeback")
    )


def test_detects_feed_duplicates_and_constraint_violations(spark, inputs):
    tables = {
        schemas.SKUS: [{"sku": "A"}],
        schemas.GROUPS: [group(1, "Open", "2025-07-01")],
        schemas.LEDGER: [
            event(1, "A", "2025-07-02 10:00", order="replaced"),
            event(2, "A", "2025-07-02 10:00", order="kept", group=9),
        ],
        schemas.FINANCIAL_FEED: [
            page(1, "g1", sale("twice", "A", 1), sale(None, "L" * 21, 5)),
            page(
                2,
                "g2",
                sale("twice", "A", 2),
                sale("kept", "A", 3),
                sale("replaced", "A", 4),
            ),
        ],
    }
    input_dir = inputs(tables)
    rejected_df = settlement_feed.reject_duplicate_events(spark, input_dir)
    assert collect_as_dict(rejected_df, "total", "reason") == {2: "feed", 3: "stored"}
    errors_df = quality.check_feed_constraints(spark, input_dir).select(
        "event_pos", "field", "rule"
    )
    assert bag(errors_df) == bag(
        [
            (1, "order_id", "required"),
            (1, "seller_sku", "too_long"),
            (1, "seller_sku", "unknown"),
        ]
    )


def test_lists_closed_groups_that_reload_would_change_or_reject(spark, inputs):
    def make_closed_page(n, *extra_events, fee=-5, total=1):
        closed_page = page(
            n, f"g{n}", sale(f"o{n}", "A", 9), *extra_events, total=total
        )
        return closed_page | {"service_fee_events": [{"fees": entries(Storage=fee)}]}

    group_ids = range(1, 6)
    tables = {
        schemas.GROUPS: [group(n, "Closed", "2025-07-01", 1) for n in group_ids],
        schemas.LEDGER: [
            event(n, "A", "2025-07-02 10:00", order=f"o{n}", group=n, product_charges=9)
            for n in group_ids
        ],
        schemas.EXPENSE_EVENTS: [
            (n, n, at("2025-07-01"), "Storage", "Storage", Decimal(-5), "USD")
            for n in group_ids
        ],
        schemas.FINANCIAL_FEED: [
            make_closed_page(1, fee=-900),
            make_closed_page(2, sale("refused", None, 4)),
            make_closed_page(3, sale("new", "A", 4)),
            make_closed_page(4, total=3),
            make_closed_page(5, sale("abroad", "A", 4, "EUR")),
        ],
    }
    assert bag(reconciliation.restated_closed_groups(spark, inputs(tables))) == bag(
        [
            ("g1", 0, 0, 0, 1, 0, -895, 0, None),
            ("g3", 1, 0, 0, 0, 4, 0, 0, None),
            ("g4", 0, 0, 0, 0, 0, 0, 2, None),
            ("g5", 0, 0, 0, 0, 0, 0, 0, "mixed_currencies"),
        ]
    )


def test_sales_and_refunds_are_grouped_by_currency(spark, inputs):
    refund = event(2, "A", "2025-06-02", "Refund", product_charges=-4) | {
        "currency_code": "EUR"
    }
    tables = {
        schemas.SKU_COSTS: [cost("A", 1, "1970-01-01")],
        schemas.LEDGER: [
            event(1, "A", "2025-06-01", product_charges=9, fba_fees=-2),
            refund,
        ],
    }
    expected = [
        ("2025-06", "EUR", -1, -4, 0, -4, 1),
        ("2025-06", "USD", 1, 9, -2, 7, -1),
    ]
    assert profit.trade_by_currency(spark, inputs(tables)).collect() == expected
