"""Test listing reports, lookups and dry runs against hand-computed results."""

import json
from decimal import Decimal

from tests.rows import at, cost, event, page, sale, stock_record, make_upload_rows
from tests.support import bag, collect_as_dict
from tillbook import schemas
from tillbook.loaders.catalog import load_case_packs
from tillbook.plans import events, expenses, inbound, quality, settlement_feed, skus


def parts(**amounts):
    return [
        {"type": kind, "amount": Decimal(amount)} for kind, amount in amounts.items()
    ]


def order_event(posted, quantity=1, **item_fields):
    item = {"seller_sku": "A", "quantity": quantity, **item_fields}
    return {
        "order_id": "o1",
        "marketplace_name": "M",
        "posted_date": posted,
        "item_list": [item],
    }


def test_items_are_classified_and_aggregated_by_order_event_type_and_sku(spark, inputs):
    fees = parts(
        FBAWeight=-3, Commission=-2, ShippingChargeback=-1, RefundCommission=-4
    )
    item_fields = {
        "charges": parts(Principal=20, Tax=2, ShippingCharge=5, ReturnShipping=6),
        "fees": fees,
        "promotions": parts(Coupon=-7),
        "taxes_withheld": parts(State=-2),
    }
    lost = {"seller_sku": "A", "quantity": 2, "total_amount": {"amount": Decimal(9)}}
    first_page = page(
        1, "g1", order_event("2025-07-03T01:02:03.999Z", **item_fields)
    ) | {
        "chargeback_events": [order_event("2025-07-01T00:00:00Z", **item_fields)],
        "adjustment_events": [
            {"adjustment_type": "Lost", "posted_date": "?", "item_list": [lost]}
        ],
    }
    gift_wrap = order_event("2025-07-02T00:00:00Z", None, charges=parts(GiftWrap=1))
    refund = order_event("2025-07-04T00:00:00Z", taxes_withheld=parts(State=8))
    second_page = page(2, "g1", gift_wrap) | {"refund_events": [refund]}
    stale_page = page(0, "g1", sale("old", "A", 1), pulled="2025-07-04")
    input_dir = inputs(
        {schemas.FINANCIAL_FEED: [second_page, first_page, second_page, stale_page]}
    )

    result_df = settlement_feed.compress_shipment_events(spark, input_dir).drop(
        "group_id", "sku"
    )
    sold_at = at("2025-07-03 01:02:03")
    refunded_at = at("2025-07-04")
    assert bag(result_df) == bag(
        [
            ("o1", "Order", sold_at, "M", 1, 26, 2, 5, 0, 1, 0, -2, -7, -2, -3, -5, 15),
            (
                "o1",
                "Refund",
                refunded_at,
                "M",
                2,
                20,
                2,
                11,
                0,
                0,
                0,
                8,
                -7,
                -6,
                -4,
                0,
                24,
            ),
            ("NO_ORDER", "Lost", None, "Market.example", 2, *[0] * 10, 9, 9),
        ]
    )


def test_mixed_currency_check_uses_only_latest_pull(spark, inputs):
    pages = [
        page(1, "g1", sale("o", "A", 1, "EUR"), pulled="2025-07-04"),
        page(2, "g1", sale("o", "A", 1, None)),
        page(3, "g2", sale("o", "A", 1, "usd")),
        page(4, "g2") | {"ad_payment_events": [{"tax_value": {"currency": "CAD"}}]},
    ]
    mixed_df = settlement_feed.mixed_currency_groups(
        spark, inputs({schemas.FINANCIAL_FEED: pages})
    )
    assert bag(mixed_df) == bag([("g2", "USD", 3, "CAD,USD,usd")])


def test_clawbacks_and_other_events(spark, inputs):
    event_types = [
        "ORDER ",
        "refund",
        " Order",
        "Lost",
        "lost_ClawBack_2",
        "lost_ClawBack_2",
    ]
    input_dir = inputs(
        {schemas.LEDGER: [event(n, "A", None, t) for n, t in enumerate(event_types)]}
    )
    assert collect_as_dict(events.clawbacks(spark, input_dir), "id", "event_type") == {
        4: event_types[4],
        5: event_types[5],
    }
    assert sorted(
        collect_as_dict(events.other_events(spark, input_dir), "id", "sku")
    ) == [2, 3, 4, 5]


def test_overhead_sales_tax_and_inbound_fees(spark, inputs):
    manual_expenses = [
        ("2024-01-01", "Rent", -5),
        ("2024-01-31 23:59:59", "RENT ", -5),
        ("2024-02-01", "Salary", -3),
        ("2024-02-02", "salary", 3),
        ("2024-02-03", " Rent", -1),
        ("2025-01-01", "Rent", -1),
    ]
    fees = [
        ("FBAInbound", -4),
        ("FBAINBOUND ", -1),
        ("Inbound x", 0),
        ("Ads", -9),
        (None, -9),
    ]
    taxes = {
        "product_charges_tax": 5,
        "shipping_charges_tax": 2,
        "giftwrap_charges_tax": 1,
    }
    tables = {
        schemas.EXPENSES: [
            (n, "shop", at(timestamp), expense_type, None, Decimal(total))
            for n, (timestamp, expense_type, total) in enumerate(manual_expenses)
        ],
        schemas.EXPENSE_EVENTS: [
            (n, 1, at("2024-01-01"), expense_type, None, Decimal(total), "USD")
            for n, (expense_type, total) in enumerate(fees)
        ],
        schemas.LEDGER: [
            event(1, "A", "2024-03-01", marketplace_facilitator_tax=-6, **taxes),
            event(2, "A", "2024-03-31", "Refund", product_charges_tax=-1),
            event(3, "A", None, **taxes),
            event(4, "A", "2023-12-31 23:59:59", **taxes),
        ],
    }
    input_dir = inputs(tables)
    assert expenses.sga_by_month(spark, input_dir).collect() == [
        (1, "rent", -10),
        (2, "salary", 0),
    ]
    tax_summary_df = expenses.sales_tax_summary(spark, input_dir)
    assert bag(tax_summary_df) == bag([(3, "Market.example", "USD", 7, -6, 1)])
    fee_totals_df = inbound.inbound_fee_totals(spark, input_dir)
    assert collect_as_dict(fee_totals_df, "type", "total") == {
        "fbainbound": -5,
        "inbound x": 0,
    }


def test_normalizes_every_item_list_json_shape(spark, inputs):
    item = {"SellerSKU": "A", "QuantityShipped": 3}
    members = ([item, item], item, [], {"QuantityShipped": "many"})
    payloads = [
        *(json.dumps({"member": member}) for member in members),
        None,
        '{"member": [',
    ]
    records = [
        (n, at("2025-07-01"), "s", "ERROR", None, None, p)
        for n, p in enumerate(payloads)
    ]
    result_df = inbound.normalize_inbound_lists(
        spark, inputs({schemas.INBOUND_FEED: records * 2})
    )
    items = [(0, 0, "s", "list"), (0, 1, "s", "list"), (1, 0, "s", "single")]
    shapes = {2: "none", 3: "unreadable", 4: "none", 5: "unreadable"}
    assert bag(result_df) == bag(
        [(*row, "A", 3, None, None) for row in items]
        + [(n, None, "s", shape, None, None, None, None) for n, shape in shapes.items()]
    )


def test_upload_dry_run_counts_lines_by_category(spark, inputs):
    catalog = (
        '"sku","vendor"',
        '"A","V","3" hook","d"',
        '"A","V","t","d","v","6"',
        '"B","V"',
        "",
    )
    costs = ("SKU,cost\r", "A,1.5\r", "a,2,2025-02-28,,", "B,2,2025-02-29", "B, 2")
    lines = make_upload_rows("catalog", "k.csv", "2025-07-01", *catalog)
    lines += make_upload_rows("cost", "c.csv", "2025-07-01", *costs, first_id=11)
    assert bag(
        quality.check_upload_files(spark, inputs({schemas.UPLOAD_LINES: lines}))
    ) == bag(
        [("k.csv", "catalog", 5, 1, 2, 2, 1, 4), ("c.csv", "cost", 5, 1, 2, 2, 2, 14)]
    )


def test_case_packs_are_inserted_updated_or_unchanged(spark, inputs):
    pack = {"vendor_sku": "v", "pack_size": 6}
    existing = [{"sku": sku, "vendor_name": "V", "case_pack": pack} for sku in "ABCD"]
    suffixes = {
        "A": ',"v","06"',
        "B": ',"v","12"',
        "C": "",
        "D": ',"v","-1"',
        "E": ',"w","2"',
    }
    csv_lines = (f'"{sku}","V","t","d"{suffix}' for sku, suffix in suffixes.items())
    rows = make_upload_rows("catalog", "k.csv", "2025-07-01", *csv_lines)
    packs_df = load_case_packs(
        spark, inputs({schemas.SKUS: existing, schemas.UPLOAD_LINES: rows})
    )
    unchanged = [(sku, "v", 6, "unchanged") for sku in "ACD"]
    assert bag(packs_df) == bag(
        [*unchanged, ("B", "v", 12, "updated"), ("E", "w", 2, "inserted")]
    )


def test_catalog_lookups(spark, inputs):
    products = [
        ("A", "V", "tools", "Unknown", None),
        ("a", None, None, "t", "UNKNOWN "),
        ("B", "unknown", None, "t", "d"),
        ("C", " Unknown", None, "t", "d"),
    ]
    history = [cost("A", 1, "1970-01-01"), cost("A", 1, "2030-01-01", "2029-01-01")]
    costs = [*history, cost("a", 2, "1970-01-01")]
    input_dir = inputs({schemas.SKUS: products, schemas.SKU_COSTS: costs})
    assert bag(skus.sku_details(spark, input_dir, sku="A")) == bag(
        [("A", None, "V", "tools")]
    )
    assert skus.sku_details(spark, input_dir, sku="a").isEmpty()
    assert bag(skus.sku_cost_history(spark, input_dir, sku="A")) == bag(history)
    assert bag(skus.unknown_skus(spark, input_dir)) == bag([("a",), ("B",)])


def test_report_text_is_rounded_padded_and_truncated(spark, inputs):
    long_sku = "A-VERY-LONG-CODE"
    ledger = [
        event(
            1, long_sku, None, quantity=1204, product_charges=-2469, fba_fees="1234.5"
        ),
        event(2, "B", None, other_fees="-0.49"),
    ]
    rows = (
        skus.format_sku_report(spark, inputs({schemas.LEDGER: ledger}))
        .orderBy("sku")
        .collect()
    )
    assert [row[:5] for row in rows] == [
        (long_sku, "1,204", "-$2,469.00", "-$1,235", "50.0%"),
        ("B", "1", "$0.00", "$0", "0.0%"),
    ]
    assert rows[0].text_line == "A-VERY-LONG-     1,204      -$2,469.00"
    assert rows[1].html_cell == '<td class="money">$0.00</td>'


def test_listing_families_group_transitively_linked_skus(spark, inputs):
    edges = [("B", "L1"), ("B", "L2"), ("A", "L2"), ("D", ""), ("E", ""), (None, "L3")]
    tables = {
        schemas.SKUS: [
            {"sku": "C", "active_source": {"sku_source_id": "L1"}},
            {"sku": "F"},
        ],
        schemas.INVENTORY_FEED: [
            stock_record(n, "2025-07-01", sku, 1, listing)
            for n, (sku, listing) in enumerate(edges)
        ],
        schemas.LEDGER: [
            event(n, sku, None, product_charges=n) for n, sku in enumerate("ACDZ", 1)
        ],
    }
    family = [(sku, "A", 3, 3) for sku in "ABC"]
    singletons = [("D", "D", 1, 3), ("E", "E", 1, 0), ("F", "F", 1, 0)]
    assert bag(skus.listing_families(spark, inputs(tables))) == bag(family + singletons)
