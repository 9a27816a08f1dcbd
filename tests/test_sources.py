"""Tests for feed and file readers. All documents are synthetic; some are malformed on purpose."""

import os
from datetime import datetime
from decimal import Decimal

import pytest

from tests.rows import at, day, make_upload_rows
from tests.support import bag, collect_as_dict, create_df
from tillbook.operators.settlements import build_expense_rows, build_ledger_rows
from tillbook.schemas import FINANCIAL_FEED, UPLOAD_LINES, schema_ddl
from tillbook.sources import inbound_feed, order_feed, uploads
from tillbook.sources.financial_feed import latest_pulls
from tillbook.sources.settlement_xml import read_settlement_xml
from tillbook.sources.tables import TableFolder
from tillbook.sources.windows import FeedWindow, resolve_feed_window

NOW = datetime(2025, 7, 20, 12)


@pytest.mark.parametrize(
    "options, start, end",
    [
        ({}, "2025-07-20", None),
        ({"default_days_back": 7}, "2025-07-13", None),
        ({"start": "2025-07-03", "duration": "DAY"}, "2025-07-03", "2025-07-04"),
        ({"start": "2025-01-31", "duration": "MONTH"}, "2025-01-31", "2025-02-28"),
        ({"end": "2025-01-15", "duration": "MONTH"}, "2024-12-15", "2025-01-15"),
        ({"start": "2025-07-19", "duration": "WEEK"}, "2025-07-19", "2025-07-20 11:57"),
    ],
)
def test_resolves_feed_window_from_options(options, start, end):
    assert resolve_feed_window(NOW, **options) == FeedWindow(at(start), end and at(end))


@pytest.mark.parametrize(
    "options",
    [
        {"start": "2025-07-21"},
        {"start": "20250701"},
        {"start": "2025-02-30"},
        {"start": "2025-07-01", "duration": "YEAR"},
        {"start": "2025-07-02", "end": "2025-07-01"},
        {"start": "2025-07-01", "end": "2025-07-02", "duration": "DAY"},
    ],
)
def test_rejects_invalid_feed_windows(options):
    with pytest.raises(ValueError):
        resolve_feed_window(NOW, **options)


def test_parses_every_inbound_item_json_shape(spark):
    malformed_docs = (
        "",
        "null",
        "[{}]",
        "{} x",
        "{},{}",
        "{'member': []}",
        '{"member": [{"SellerSKU": "a"}]',
        '{"member": "[]"}',
        '{"member": [null]}',
        '{"member": [[{}]]}',
        '{"member": {"SellerSKU": 5}}',
        '{"member": [{}, {"QuantityShipped": "1"}]}',
        '{"member": {"QuantityShipped": 1.5}}',
        '{"member": {"QuantityShipped": 3000000000}}',
    )
    expected = dict.fromkeys(malformed_docs, ("unreadable", None)) | {
        None: ("none", None),
        ' {"Member": [{}]}\n': ("none", None),
        '{"member": []}': ("none", []),
        '{"member": {}}': ("single", [None]),
        '{"x": {"member": 1}, "member": {"SellerSKU": "007"}}': ("single", ["007"]),
        '{"member": [{"SellerSKU": "\\u00e4"}, {"sellersku": "b"}]}': (
            "list",
            ["ä", None],
        ),
    }
    parsed_df = inbound_feed.with_parsed_items(
        create_df(spark, "item_data string", [(text,) for text in expected])
    )
    rows = parsed_df.select("item_data", "shape", "items.sku").collect()
    assert {text: (shape, skus) for text, shape, skus in rows} == expected


def order_item_xml(content):
    return f"<OrderItems><OrderItem>{content}</OrderItem></OrderItems>"


def test_order_xml_is_never_partially_parsed(spark):
    valid_xml = order_item_xml("<QuantityOrdered> 2 </QuantityOrdered>")
    malformed_docs = (
        "",
        valid_xml[:-1],
        valid_xml + "x",
        valid_xml + valid_xml,
        "<OrderItems/>x",
        order_item_xml("<Title>a & b</Title>"),
        order_item_xml("<Title>a</title>"),
        order_item_xml("<QuantityShipped>1.5</QuantityShipped>"),
        *(
            order_item_xml(f"<ItemTax><Amount>{n}</Amount></ItemTax>")
            for n in ("1,5", "1.239", "1e2")
        ),
    )
    expected = dict.fromkeys(malformed_docs) | {
        None: None,
        valid_xml: 2,
        f'<?xml version="1.0"?>\n<!-- pulled -->{valid_xml}\n': 2,
        valid_xml.replace(
            "<OrderItems>", '<OrderItems xmlns="http://market.example/">'
        ): 2,
        "<OrderItems />": 0,
        order_item_xml("<quantityordered>many</quantityordered>"): 0,
        order_item_xml("<Gift><QuantityOrdered>9</QuantityOrdered></Gift>"): 0,
        valid_xml.replace("<OrderItem>", "<OrderItem/>" * 5000 + "<OrderItem>"): 2,
    }
    orders_df = order_feed.with_items(
        create_df(spark, "items_xml string", [(text,) for text in expected])
    )
    assert (
        dict(orders_df.select("items_xml", order_feed.ordered_units()).collect())
        == expected
    )


def test_parses_order_item_fields(spark):
    document = order_item_xml(
        "<OrderItemId>007</OrderItemId><SellerSKU>null</SellerSKU><ASIN> </ASIN>"
        "<Title>\n Salt &amp; &lt;Pepper&gt; &#228; </Title>"
        "<ItemPrice><Amount>-1.5</Amount></ItemPrice><ItemTax><Amount/></ItemTax>"
    )
    orders_df = order_feed.with_items(
        create_df(spark, "items_xml string", [(document,)])
    )
    item = orders_df.select(order_feed.item_columns(orders_df["items"][0])).first()
    assert item == (
        "007",
        "null",
        None,
        "Salt & <Pepper> ä",
        0,
        0,
        Decimal("-1.5"),
        *[0] * 7,
    )


def test_order_item_cdata_is_preserved(spark):
    document = order_item_xml(
        "<asin>no</asin><Title><![CDATA[<title>x]]></Title><title>no</title>"
    )
    orders_df = order_feed.with_items(
        create_df(spark, "items_xml string", [(document,)])
    )
    item = orders_df.select(order_feed.item_columns(orders_df["items"][0])).first()
    assert (item.title, item.asin) == ("<title>x", None)


def parse(spark, parser, upload_type, lines, *columns):
    lines_df = create_df(
        spark,
        schema_ddl(UPLOAD_LINES.columns),
        make_upload_rows(upload_type, "f", "2025-07-09 08:00", *lines),
    )
    return {
        text: tuple(values)
        for text, *values in parser(lines_df).select("line_text", *columns).collect()
    }


def test_catalog_lines_preserve_unescaped_inch_marks(spark):
    expected = {
        '"A","V","4-1/2" hook, 3"","steel"': (None, '4-1/2" hook, 3"', None),
        '"A","V",,"steel","V9","12"': (None, "", "12"),
        '"A","V","t","d","",""': (None, "t", None),
        '"A","V","t",""': ("wrong_field_count", "t", None),
        "": ("wrong_field_count", None, None),
    }
    actual = parse(
        spark, uploads.catalog_lines, "catalog", expected, "fault", "title", "pack_text"
    )
    assert actual == expected


def test_parses_cost_lines(spark):
    expected = {
        "A,1.5,2025-01-02\r": (False, None, day("2025-01-02")),
        "A,1.5,,": (False, None, day("2025-07-09")),
        "A,1.5\r\r": (False, "unreadable_cost", day("2025-07-09")),
        "A,1.5,2025-02-30": (False, "unreadable_date", None),
        "SKU,cost,start": (True, None, None),
    }
    actual = parse(
        spark, uploads.cost_lines, "cost", expected, "skipped", "fault", "start_date"
    )
    assert actual == expected


def test_text_files_preserve_line_order_across_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "400")
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    files = {
        name: [f"{name} {n * 7919 % 100}\r" for n in range(200)] + [""]
        for name in ("a.csv", "b.csv")
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
        os.utime(tmp_path / name, (86400, 86400))

    rows = (
        uploads.read_upload_files(session, [str(tmp_path)], "cost")
        .orderBy("line_id")
        .collect()
    )
    assert [row.line_text for row in rows] == files["a.csv"] + files["b.csv"]
    assert [row.line_id % uploads.MAX_LINES_PER_FILE for row in rows] == 2 * list(
        range(1, 202)
    )
    assert {row.loaded_at for row in rows} == {at("1970-01-02")}


@pytest.mark.parametrize("file_format", ["json", "orc"])
def test_nested_feed_round_trips_through_other_formats(
    spark, dirty_folder, tmp_path, file_format
):
    feed_df = TableFolder(spark, dirty_folder).read(FINANCIAL_FEED)
    output_folder = TableFolder(spark, str(tmp_path), file_format)
    feed_df.write.save(output_folder.location(FINANCIAL_FEED), file_format)
    assert output_folder.read(FINANCIAL_FEED).orderBy("page_id").collect() == (
        feed_df.orderBy("page_id").collect()
    )


def nested_xml(path, *content):
    tags = path.split("/")
    return "".join(
        [
            *(f"<{tag}>" for tag in tags),
            *content,
            *(f"</{tag}>" for tag in reversed(tags)),
        ]
    )


def usd_amount_xml(tag, amount):
    return nested_xml(
        tag, nested_xml("CurrencyAmount", amount), nested_xml("CurrencyCode", "USD")
    )


def component(tag_prefix, entry_type, amount):
    return nested_xml(
        f"{tag_prefix}Component",
        nested_xml(f"{tag_prefix}Type", entry_type),
        usd_amount_xml(f"{tag_prefix}Amount", amount),
    )


def test_builds_ledger_and_expense_rows_from_xml_pages(spark, tmp_path):
    order_xml = nested_xml("OrderId", "o1") + nested_xml(
        "PostedDate", "2025-07-02T10:00:00Z"
    )
    item_xml = nested_xml("SellerSKU", "007") + nested_xml("QuantityShipped", "1")
    withheld_tax_xml = nested_xml(
        "TaxWithheldComponent/TaxesWithheld", component("Charge", "Tax", "-0.4")
    )
    shipment_xml = nested_xml(
        "ShipmentItemList/ShipmentItem",
        item_xml,
        nested_xml(
            "ItemChargeList",
            component("Charge", "Principal", "10"),
            component("Charge", "Tax", "0.8"),
        ),
        nested_xml("ItemFeeList", component("Fee", "Commission", "-1.5")),
        nested_xml("PromotionList/Promotion", usd_amount_xml("PromotionAmount", "-1")),
        nested_xml("ItemTaxWithheldList", withheld_tax_xml, withheld_tax_xml),
    )
    refund_xml = nested_xml(
        "ShipmentItemAdjustmentList/ShipmentItem",
        item_xml,
        nested_xml("ItemChargeAdjustmentList", component("Charge", "Principal", "-10")),
    )
    adjustment_xml = nested_xml(
        "AdjustmentItemList/AdjustmentItem",
        nested_xml("SellerSKU", "007"),
        usd_amount_xml("TotalAmount", "4"),
    )
    events_xml = nested_xml(
        "FinancialEvents",
        nested_xml("ShipmentEventList/ShipmentEvent", order_xml, shipment_xml),
        nested_xml("RefundEventList/ShipmentEvent", order_xml, refund_xml),
        nested_xml(
            "AdjustmentEventList/AdjustmentEvent",
            nested_xml("AdjustmentType", "LOST"),
            adjustment_xml,
        ),
        nested_xml(
            "ServiceFeeEventList/ServiceFeeEvent/FeeList",
            component("Fee", "Storage", "-2"),
        ),
        nested_xml(
            "ProductAdsPaymentEventList/ProductAdsPaymentEvent",
            usd_amount_xml("transactionValue", "-3"),
        ),
    )
    (tmp_path / "page.xml").write_text(
        '<FinancialEventGroup pageId="5" pulledAt="2025-07-05T00:00:00Z">'
        f"{nested_xml('FinancialEventGroupId', 'g1')}{events_xml}</FinancialEventGroup>"
    )

    feed_df = read_settlement_xml(spark, [str(tmp_path)])
    assert (
        feed_df.dtypes
        == create_df(spark, schema_ddl(FINANCIAL_FEED.columns), []).dtypes
    )
    assert feed_df.select("page_id", "pulled_at", "original_total").collect() == [
        (5, at("2025-07-05"), None)
    ]
    assert bag(build_ledger_rows(feed_df).select("event_type", "sku", "total")) == bag(
        [("Order", "007", Decimal("7.5")), ("Refund", "007", -10), ("LOST", "007", 4)]
    )
    expenses_df = build_expense_rows(feed_df, latest_pulls(feed_df))
    assert collect_as_dict(expenses_df, "type", "total") == {
        "Storage": -2,
        "Advertising": -3,
    }
