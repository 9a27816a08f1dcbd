"""Read settlement pages from the marketplace's native XML into the financial feed schema.

Each `FinancialEventGroup` element is one page, to which the poller has added the attributes
`pageId` and `pulledAt`. In XML, a single-element list is indistinguishable from a plain element;
the explicit schema ensures that it is still parsed as an array.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_compact, flatten, struct, transform, when

from tillbook.functions.times import read_feed_time
from tillbook.schemas import FINANCIAL_FEED, MONEY, schema_ddl, struct_ddl


class XmlElement(NamedTuple):
    """A field's XML path (`*` marks a repeated tag) and its data type or nested fields."""

    path: str
    content: "str | Mapping[str, Element]" = "string"


def _price_element(tag: str) -> XmlElement:
    return XmlElement(
        tag,
        {
            "amount": XmlElement("CurrencyAmount", MONEY),
            "currency": XmlElement("CurrencyCode"),
        },
    )


def _components_element(path: str, component_type: str) -> XmlElement:
    return XmlElement(
        path,
        {
            "type": XmlElement(f"{component_type}Type"),
            "amount": XmlElement(f"{component_type}Amount/CurrencyAmount", MONEY),
            "currency": XmlElement(f"{component_type}Amount/CurrencyCode"),
        },
    )


def _order_events_element(event_type: str, order_id_tag: str) -> XmlElement:
    """Build the field mapping for shipment, refund or chargeback events.

    All three share a structure, but refunds and chargebacks use `AdjustmentList` tags.
    """
    suffix = "List" if event_type == "Shipment" else "AdjustmentList"
    taxes_withheld_path = (
        "ItemTaxWithheldList/TaxWithheldComponent*/TaxesWithheld/ChargeComponent*"
    )
    item_fields = {
        "seller_sku": XmlElement("SellerSKU"),
        "quantity": XmlElement("QuantityShipped", "int"),
        "charges": _components_element(
            f"ItemCharge{suffix}/ChargeComponent*", "Charge"
        ),
        "fees": _components_element(f"ItemFee{suffix}/FeeComponent*", "Fee"),
        "promotions": _components_element(f"Promotion{suffix}/Promotion*", "Promotion"),
        "taxes_withheld": _components_element(taxes_withheld_path, "Charge"),
    }
    return XmlElement(
        f"FinancialEvents/{event_type}EventList/ShipmentEvent*",
        {
            "order_id": XmlElement(order_id_tag),
            "marketplace_name": XmlElement("MarketplaceName"),
            "posted_date": XmlElement("PostedDate"),
            "item_list": XmlElement(f"ShipmentItem{suffix}/ShipmentItem*", item_fields),
        },
    )


def _build_page_layout(order_id_tag: str) -> dict[str, XmlElement]:
    adjustment_item_fields = {
        "seller_sku": XmlElement("SellerSKU"),
        "quantity": XmlElement("Quantity", "int"),
        "per_unit_amount": _price_element("PerUnitAmount"),
        "total_amount": _price_element("TotalAmount"),
    }
    return {
        "page_id": XmlElement("_pageId", "bigint"),
        "pulled_at": XmlElement("_pulledAt"),
        "group_id": XmlElement("FinancialEventGroupId"),
        "processing_status": XmlElement("ProcessingStatus"),
        "fund_transfer_status": XmlElement("FundTransferStatus"),
        "fund_transfer_date": XmlElement("FundTransferDate"),
        "group_start": XmlElement("FinancialEventGroupStart"),
        "group_end": XmlElement("FinancialEventGroupEnd"),
        "trace_id": XmlElement("TraceId"),
        "account_tail": XmlElement("AccountTail"),
        "beginning_balance": _price_element("BeginningBalance"),
        "original_total": _price_element("OriginalTotal"),
        "shipment_events": _order_events_element("Shipment", order_id_tag),
        "refund_events": _order_events_element("Refund", order_id_tag),
        "chargeback_events": _order_events_element("Chargeback", order_id_tag),
        "adjustment_events": XmlElement(
            "FinancialEvents/AdjustmentEventList/AdjustmentEvent*",
            {
                "adjustment_type": XmlElement("AdjustmentType"),
                "posted_date": XmlElement("PostedDate"),
                "adjustment_amount": _price_element("AdjustmentAmount"),
                "item_list": XmlElement(
                    "AdjustmentItemList/AdjustmentItem*", adjustment_item_fields
                ),
            },
        ),
        "service_fee_events": XmlElement(
            "FinancialEvents/ServiceFeeEventList/ServiceFeeEvent*",
            {"fees": _components_element("FeeList/FeeComponent*", "Fee")},
        ),
        "ad_payment_events": XmlElement(
            "FinancialEvents/ProductAdsPaymentEventList/ProductAdsPaymentEvent*",
            {
                "posted_date": XmlElement("postedDate"),
                "invoice_id": XmlElement("invoiceId"),
                "base_value": _price_element("baseValue"),
                "tax_value": _price_element("taxValue"),
                "transaction_value": _price_element("transactionValue"),
            },
        ),
    }


def _infer_child_types(elements: Sequence[XmlElement]) -> dict[str, str]:
    """Return the DDL type of each top-level tag in the elements' paths, for the reader schema."""
    children_by_tag: dict[str, list[XmlElement]] = {}
    types = {}
    for path, content in elements:
        tag, _, subpath = path.partition("/")
        if subpath:
            children_by_tag.setdefault(tag, []).append(XmlElement(subpath, content))
        elif isinstance(content, str):
            types[tag] = content
        else:
            children_by_tag[tag] = list(content.values())
    types |= {
        tag: struct_ddl(**_infer_child_types(children))
        for tag, children in children_by_tag.items()
    }
    return {
        tag.removesuffix("*"): f"array<{data_type}>" if tag.endswith("*") else data_type
        for tag, data_type in types.items()
    }


def _extract_value(parent: Column, element: XmlElement) -> Column:
    path, content = element
    if not path:
        if isinstance(content, str):
            return parent
        fields = (
            _extract_value(parent, child).alias(name) for name, child in content.items()
        )
        return when(parent.isNotNull(), struct(*fields))
    tag, _, subpath = path.partition("/")
    child = parent[tag.removesuffix("*")]
    subelement = XmlElement(subpath, content)
    if not tag.endswith("*"):
        return _extract_value(child, subelement)
    values = transform(child, lambda entry: _extract_value(entry, subelement))
    return flatten(array_compact(values)) if "*" in subpath else values


def read_settlement_xml(
    spark: SparkSession, paths: Sequence[str], order_id_tag: str = "OrderId"
) -> DataFrame:
    """Read XML page files as financial feed rows. The order ID tag varies by marketplace.

    A malformed page fails the read, because dropping it would load an incomplete settlement.
    """
    layout = _build_page_layout(order_id_tag)
    pages = (
        spark.read.schema(schema_ddl(_infer_child_types(list(layout.values()))))
        .options(rowTag="FinancialEventGroup", mode="FAILFAST")
        .xml(list(paths))
    )
    page = struct(*pages.columns)
    feed = pages.select(
        *(
            _extract_value(page, layout[name]).alias(name)
            for name in FINANCIAL_FEED.columns
        )
    )
    return feed.withColumn("pulled_at", read_feed_time("pulled_at"))
