"""Parse the polled order feed, where each record is an order snapshot with its items as XML."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    col,
    exists,
    from_xml,
    lit,
    nullif,
    regexp_replace,
    when,
)

from tillbook.functions.columns import (
    any_of,
    with_pushdown_barrier,
    first_match,
    fill_null,
    fill_null_array,
)
from tillbook.functions.text import fully_matches
from tillbook.functions.times import read_feed_time
from tillbook.operators.latest import get_latest_records
from tillbook.schemas import MONEY, POLL_ORDER, struct_array_ddl, struct_ddl

# Map the XML tags of an order item to output column names.
TEXT_ELEMENTS = {
    "OrderItemId": "order_item_id",
    "SellerSKU": "sku",
    "ASIN": "asin",
    "Title": "title",
}
QUANTITY_ELEMENTS = {
    "QuantityOrdered": "quantity_ordered",
    "QuantityShipped": "quantity_shipped",
}
PRICE_ELEMENTS = {
    "ItemPrice": "item_price",
    "ItemTax": "item_tax",
    "ShippingPrice": "shipping_price",
    "ShippingTax": "shipping_tax",
    "ShippingDiscount": "shipping_discount",
    "GiftWrapPrice": "gift_wrap_price",
    "GiftWrapTax": "gift_wrap_tax",
    "PromotionDiscount": "promotion_discount",
}

# Read amounts as strings and cast them later, because the XML reader would parse `1,5` as 15.
ITEMS_SCHEMA = struct_ddl(
    OrderItem=struct_array_ddl(
        **dict.fromkeys(TEXT_ELEMENTS, "string"),
        **dict.fromkeys(QUANTITY_ELEMENTS, "int"),
        **dict.fromkeys(PRICE_ELEMENTS, struct_ddl(Amount="string")),
    ),
    _fault="string",
)
XML_OPTIONS = {"columnNameOfCorruptRecord": "_fault", "excludeAttribute": "true"}

# The XML reader accepts any root element and ignores trailing content, so validate both here.
_XML_MISC_PATTERN = r"(?>\s+|<\?.*?\?>|<!--.*?-->)*+"
DOCUMENT_PATTERN = rf"(?s){_XML_MISC_PATTERN}<OrderItems(?:\s[^>]*?)?(?>/>|>.*?</OrderItems\s*>){_XML_MISC_PATTERN}"

# The reader is also case-insensitive, so tags that differ from a known tag only in case are renamed.
# Each match extends from the previous match to the next such tag, skipping CDATA and comments.
_KNOWN_TAG_PATTERN = "(?:{})[\\s/>]".format(
    "|".join(
        ["OrderItem", "Amount", *TEXT_ELEMENTS, *QUANTITY_ELEMENTS, *PRICE_ELEMENTS]
    )
)
_MISCASED_TAG_PATTERN = rf"</?+(?!{_KNOWN_TAG_PATTERN})(?=(?i:{_KNOWN_TAG_PATTERN}))"
_XML_TOKEN_PATTERN = (
    rf"[^<]++|<!\[CDATA\[.*?\]\]>|<!--.*?-->|(?!{_MISCASED_TAG_PATTERN})<"
)
UP_TO_MISCASED_TAG_PATTERN = rf"(?s)\G(?>{_XML_TOKEN_PATTERN})*+{_MISCASED_TAG_PATTERN}"

# A valid amount is a plain decimal that needs no rounding, so `1e2` and `1.239` are rejected.
EXACT_AMOUNT_PATTERN = r"[+-]?[0-9]*(\.[0-9]{0,2}0*)?"


def get_latest_orders(feed: DataFrame, *columns: str) -> DataFrame:
    """Return the latest record for each order, with the given columns and `purchased_at`."""
    records = feed.filter(col("order_id").isNotNull()).select(
        "order_id", *POLL_ORDER, "purchase_date", *columns
    )
    orders = get_latest_records(records, ["order_id"], POLL_ORDER)
    return orders.withColumn("purchased_at", read_feed_time("purchase_date"))


def _has_invalid_amount(item: Column) -> Column:
    amounts = (item[tag]["Amount"] for tag in PRICE_ELEMENTS)
    return any_of(
        (amount != "")
        & (
            amount.try_cast(MONEY).isNull()
            | ~fully_matches(amount, EXACT_AMOUNT_PATTERN)
        )
        for amount in amounts
    )


def with_items(orders: DataFrame) -> DataFrame:
    """Parse `items_xml` into an `items` array, which is null if the XML is null or invalid."""
    sanitized_xml = regexp_replace("items_xml", UP_TO_MISCASED_TAG_PATTERN, "$0x")
    validated_xml = when(fully_matches("items_xml", DOCUMENT_PATTERN), sanitized_xml)
    document = col("document")
    items = fill_null_array(document["OrderItem"])
    is_valid = (
        document.isNotNull()
        & document["_fault"].isNull()
        & ~fill_null(exists(items, _has_invalid_amount), False)
    )
    return (
        orders.withColumn(
            "document",
            with_pushdown_barrier(from_xml(validated_xml, ITEMS_SCHEMA, XML_OPTIONS)),
        )
        .withColumn("items", when(is_valid, items))
        .drop("document")
    )


def item_columns(item: Column) -> list[Column]:
    """Flatten an item into typed columns. Empty strings become null and missing numbers become 0."""
    return [
        *(
            nullif(item[tag], lit("")).alias(name)
            for tag, name in TEXT_ELEMENTS.items()
        ),
        *(
            fill_null(item[tag], 0).alias(name)
            for tag, name in QUANTITY_ELEMENTS.items()
        ),
        *(
            fill_null(item[tag]["Amount"].try_cast(MONEY), 0).alias(name)
            for tag, name in PRICE_ELEMENTS.items()
        ),
    ]


def ordered_units() -> Column:
    """Return the total quantity ordered across `items`, or null if `items` is null."""
    quantities = array_compact("items.QuantityOrdered")
    return aggregate(
        quantities, lit(0).cast("bigint"), lambda acc, quantity: acc + quantity
    )


def order_error() -> Column:
    """Return the order's first parse error code, or null. Requires the `items` column."""
    return first_match(
        {
            "unreadable_items": col("items_xml").isNotNull() & col("items").isNull(),
            "missing_purchase_date": col("purchase_date").isNull(),
            "unreadable_purchase_date": col("purchased_at").isNull(),
        }
    )
