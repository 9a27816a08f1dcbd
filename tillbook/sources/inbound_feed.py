"""Parsing and validation for the polled feed of inbound warehouse shipments.

Items arrive as a JSON string, `{"member": X}`. The marketplace sends X as an array, sends it as
a single object if there is only one item, or omits it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    exists,
    from_json,
    lit,
    posexplode_outer,
    schema_of_variant,
    size,
    struct,
    transform,
    when,
)

from tillbook.functions.columns import (
    any_of,
    with_pushdown_barrier,
    first_match,
    fill_null,
)
from tillbook.functions.text import is_valid_sku
from tillbook.schemas import INBOUND_QUANTITIES, struct_array_ddl, struct_ddl

# The SKU is read as a variant because a string field would silently accept numbers and objects.
ITEM_SCHEMA = struct_ddl(
    SellerSKU="variant",
    QuantityShipped="int",
    QuantityInCase="int",
    QuantityReceived="int",
)
STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "fault",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# JSON matching this prefix skips the array parse, because a failed parse is slow.
SINGLE_MEMBER_PATTERN = r'\A\{\s*"member"\s*:\s*\{'


def _parse_document(json_col: Column, member_schema: str) -> Column:
    """Parse JSON into a struct with a `member` field; null unless it is exactly one such object.

    Spark's parser stops at the end of the first value. Wrapping the input in an array followed
    by a sentinel field forces the parser to read and validate all of it.
    """
    wrapped = concat(lit('{"documents":['), json_col, lit('],"closed":true}'))
    schema = struct_ddl(
        documents=struct_array_ddl(member=member_schema),
        closed="boolean",
        fault="string",
    )

    def extract_document(parsed: Column) -> Column:
        is_valid = (
            parsed["fault"].isNull()
            & parsed["closed"]
            & (size(parsed["documents"]) == 1)
        )
        return when(is_valid, parsed["documents"][0])

    return transform(
        array(from_json(wrapped, schema, STRICT_JSON_OPTIONS)), extract_document
    )[0]


def _has_invalid_type(item: Column) -> Column:
    sku_type = fill_null(schema_of_variant(item["SellerSKU"]), "VOID")
    return item.isNull() | ~sku_type.isin("STRING", "VOID")


def _cast_item(item: Column) -> Column:
    return struct(
        item["SellerSKU"].cast("string").alias("sku"),
        item["QuantityShipped"].alias("quantity_shipped"),
        item["QuantityInCase"].alias("quantity_in_case"),
        item["QuantityReceived"].alias("quantity_received"),
    )


def with_parsed_items(records: DataFrame) -> DataFrame:
    """Add the typed `items` array and its `shape`: `list`, `single`, `none` or `unreadable`."""
    json_col = col("item_data")
    as_list = col("as_list")
    as_single = col("as_single")
    members = when(as_single.isNull(), as_list["member"]).otherwise(
        array(as_single["member"])
    )
    parse_failed = json_col.isNotNull() & as_list.isNull() & as_single.isNull()
    shape = first_match(
        {
            "unreadable": parse_failed | exists(members, _has_invalid_type),
            "single": as_single.isNotNull(),
            "list": size(members) > 0,
        },
        otherwise="none",
    )
    parsed_list = when(
        ~json_col.rlike(SINGLE_MEMBER_PATTERN),
        _parse_document(json_col, f"array<{ITEM_SCHEMA}>"),
    )
    parsed_single = when(as_list.isNull(), _parse_document(json_col, ITEM_SCHEMA))
    items = when(col("shape") != "unreadable", transform(members, _cast_item))
    return (
        records.withColumn("as_list", with_pushdown_barrier(parsed_list))
        .withColumn("as_single", with_pushdown_barrier(parsed_single))
        .withColumn("shape", shape)
        .withColumn("items", items)
        .drop("as_list", "as_single")
    )


def explode_items(records: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode `items` into one row per item, with its `item_pos` and the parent record's columns."""
    parent_columns = [
        name for name in records.columns if name not in ("items", "item_data")
    ]
    # With an inner explode, Spark would evaluate the array twice more to check that it is non-empty.
    exploded = records.select(
        *parent_columns, posexplode_outer("items").alias("item_pos", "item")
    )
    if not keep_empty:
        exploded = exploded.filter(col("item_pos").isNotNull())
    return exploded.select(*parent_columns, "item_pos", "item.*")


def record_error() -> Column:
    """Return an error code for the first missing required field, or null if none is missing."""
    required = ("shipment_id", "shipment_status", "shipment_name", "destination")
    return first_match({f"missing_{name}": col(name).isNull() for name in required})


def item_error(catalog_skus_only: bool = False) -> Column:
    """Return an item's validation error code, or null if it is valid.

    With `catalog_skus_only`, the SKU must also have a valid length for the catalog.
    """
    quantities = [col(name) for name in INBOUND_QUANTITIES]
    return first_match(
        {
            "missing_sku": col("sku").isNull(),
            "bad_sku_length": lit(catalog_skus_only) & ~is_valid_sku("sku"),
            "missing_quantity": any_of(quantity.isNull() for quantity in quantities),
            "negative_quantity": any_of(quantity < 0 for quantity in quantities),
        }
    )


def is_loadable(statuses: Sequence[str]) -> Column:
    """Return whether a record has all required fields and one of the given statuses."""
    return record_error().isNull() & col("shipment_status").isin(*statuses)


def parse_shipment_polls(feed: DataFrame, statuses: Sequence[str]) -> DataFrame:
    """Return valid records with one of the given statuses, deduplicated and with parsed items."""
    return with_parsed_items(
        feed.filter(is_loadable(statuses)).dropDuplicates(["record_id"])
    )
