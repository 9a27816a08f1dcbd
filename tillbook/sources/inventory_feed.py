"""Parsing and validation for the inventory feed, where each record is one SKU's stock at a poll."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, when

from tillbook.functions.columns import first_match, fill_null
from tillbook.functions.times import truncate_to_date, read_feed_time
from tillbook.schemas import MAX_SKU_LENGTH, POLL_ORDER


def record_error() -> Column:
    """Return a record's validation error code, or null if it is valid."""
    sku_length = fill_null(length("seller_sku"), 0)
    in_stock = col("in_stock_supply_quantity")
    total = col("total_supply_quantity")
    return first_match(
        {
            "missing_sku": sku_length == 0,
            "sku_too_long": sku_length > MAX_SKU_LENGTH,
            "missing_quantity": in_stock.isNull() | total.isNull(),
            "negative_quantity": (in_stock < 0) | (total < 0),
        }
    )


def parse_stock_polls(feed: DataFrame) -> DataFrame:
    """Return the valid records, with columns renamed to match the stored schema.

    `instock_date` is the earliest availability date if one is given, otherwise the poll date.
    """
    availability = col("earliest_availability")
    available_at = when(
        availability["timepoint_type"] == "DateTime",
        read_feed_time(availability["date_time"]),
    )
    return feed.filter(record_error().isNull()).select(
        col("seller_sku").alias("sku"),
        *POLL_ORDER,
        "asin",
        col("in_stock_supply_quantity").alias("quantity_instock"),
        col("total_supply_quantity").alias("quantity_total"),
        truncate_to_date(coalesce(available_at, "polled_at")).alias("instock_date"),
    )
