"""Row builders for hand-written test data."""

import json
from datetime import date, datetime
from decimal import Decimal

from tillbook import schemas
from tillbook.schemas import AMOUNTS

at = datetime.fromisoformat
day = date.fromisoformat

EMPTY_TABLES = dict.fromkeys(
    (
        schemas.GROUPS,
        schemas.LEDGER,
        schemas.EXPENSE_EVENTS,
        schemas.EXPENSES,
        schemas.SKUS,
        schemas.SKU_COSTS,
        schemas.ONHAND_REPORTS,
        *schemas.INPUT_TABLES,
        *schemas.LOOKUP_TABLES,
    ),
    (),
)


def event(
    event_id, sku, posted, kind="Order", *, order="o1", quantity=1, group=1, **amounts
):
    decimal_amounts = {name: Decimal(amounts.get(name, 0)) for name in AMOUNTS}
    return {
        "id": event_id,
        "feg_id": group,
        "event_type": kind,
        "posted_dt": posted and at(posted),
        "source_order_id": order,
        "marketplace": "Market.example",
        "sku": sku,
        "quantity": quantity,
        **decimal_amounts,
        "total": sum(decimal_amounts.values()),
        "currency_code": "USD",
    }


def cost(sku, amount, start, end=None):
    return (sku, Decimal(amount), day(start), end and day(end))


def group(group_id, status, start, total=0):
    return {
        "id": group_id,
        "source_name": "www.market.example",
        "ext_financial_event_group_id": f"g{group_id}",
        "processing_status": status,
        "event_start_dt": at(start),
        "beginning_balance": Decimal(0),
        "total": Decimal(total),
        "currency_code": "USD",
    }


def sale(order, sku, amount, currency="USD"):
    charge = {"type": "Principal", "amount": Decimal(amount), "currency": currency}
    return {
        "order_id": order,
        "marketplace_name": "Market.example",
        "posted_date": "2025-07-02T10:00:00Z",
        "item_list": [{"seller_sku": sku, "quantity": 1, "charges": [charge]}],
    }


def page(
    page_id,
    group_id,
    *sales,
    status="Open",
    total=1,
    start="2025-07-01",
    pulled="2025-07-05",
):
    return {
        "page_id": page_id,
        "pulled_at": at(pulled),
        "group_id": group_id,
        "processing_status": status,
        "group_start": f"{start}T00:00:00Z",
        "beginning_balance": {"amount": Decimal(0), "currency": "USD"},
        "original_total": {"amount": Decimal(total), "currency": "USD"},
        "shipment_events": list(sales),
    }


def stock_record(record_id, polled_at, sku, quantity, listing="L1"):
    return (
        record_id,
        at(polled_at),
        sku,
        listing,
        None,
        None,
        quantity,
        quantity,
        None,
    )


def shipment_record(record_id, polled_at, status, sku, shipped=2, received=0):
    quantities = {
        "QuantityShipped": shipped,
        "QuantityInCase": 1,
        "QuantityReceived": received,
    }
    items_json = json.dumps({"member": {"SellerSKU": sku, **quantities}})
    return (record_id, at(polled_at), "s1", status, "Spring", "East", items_json)


def make_upload_rows(kind, file_name, loaded_at, *lines, first_id=1):
    return [
        (first_id + n, file_name, kind, at(loaded_at), line)
        for n, line in enumerate(lines)
    ]
