"""Reports on the latest state of each order in the order feed."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, posexplode, struct, when

from tillbook import defaults
from tillbook.functions.columns import first_match, fill_null
from tillbook.functions.times import read_feed_time, site_time_text, to_site_time
from tillbook.loaders.opening import get_books
from tillbook.loaders.rejects import write_rejects, rejected
from tillbook.schemas import ORDER_FEED
from tillbook.sources.order_feed import (
    get_latest_orders,
    item_columns,
    order_error,
    ordered_units,
    with_items,
)
from tillbook.sources.tables import TableSource, open_tables
from tillbook.sources.windows import resolve_feed_window
from tillbook.storage.scratch import materialize

DEFAULT_DAYS_BACK = 7


def _read_orders(
    orders: DataFrame, books: str | None, *columns: Column | str
) -> DataFrame:
    """Parse the orders' items once and return the requested columns.

    Records with an unparseable date or XML document are written to the rejects table in `books`.
    """
    error = order_error()
    reject_payload = when(
        error.isNotNull(), struct("order_id", "purchase_date", "items_xml")
    )
    parsed = materialize(
        with_items(orders).select(
            *columns, "record_id", error.alias("fault"), reject_payload.alias("order")
        )
    )
    rejects = rejected(
        parsed,
        "fault",
        target="orders",
        origin=lit(ORDER_FEED.name),
        identity=["record_id"],
        content=["order.*"],
    )
    get_books(orders.sparkSession, books).update(
        "read_orders", lambda transaction: write_rejects(transaction, rejects)
    )
    return parsed


def order_feed_summary(
    spark: SparkSession,
    source: TableSource,
    *,
    start: str | None = None,
    end: str | None = None,
    statuses: Sequence[str] | None = None,
    channels: Sequence[str] | None = None,
    now: datetime = defaults.REPORT_TIME,
    books: str | None = None,
) -> DataFrame:
    """Count orders and units purchased within a time window, by status and fulfilment channel.

    If `start` is omitted, the window starts seven days ago.
    """
    window = resolve_feed_window(now, start, end, default_days_back=DEFAULT_DAYS_BACK)
    group_keys = ("order_status", "fulfillment_channel")
    orders = get_latest_orders(
        open_tables(spark, source).read(ORDER_FEED), *group_keys, "items_xml"
    )
    for key, allowed_values in zip(group_keys, (statuses, channels), strict=True):
        if allowed_values is not None:
            orders = orders.filter(col(key).isin(*allowed_values))
    in_window = window.holds("purchased_at")
    in_window_or_undated = orders.filter(fill_null(in_window, True))
    units = ordered_units().alias("units")
    return (
        _read_orders(in_window_or_undated, books, *group_keys, "purchased_at", units)
        .filter(in_window)
        .groupBy(*group_keys)
        .agg(
            count("*").alias("order_count"),
            fill_null(F.sum("units"), 0).alias("unit_count"),
        )
    )


def order_item_lines(
    spark: SparkSession, source: TableSource, *, books: str | None = None
) -> DataFrame:
    """Return one typed row per order item. Missing quantities and amounts default to 0."""
    feed = open_tables(spark, source).read(ORDER_FEED)
    orders = get_latest_orders(feed, "order_status", "items_xml")
    header_cols = ("order_status", "purchased_at")
    return (
        _read_orders(orders, books, "order_id", *header_cols, "items")
        .select("*", posexplode("items").alias("item_pos", "item"))
        .select("order_id", "item_pos", *header_cols, *item_columns(col("item")))
    )


def localize_order_times(
    spark: SparkSession, source: TableSource, *, zone: str = defaults.SITE_ZONE
) -> DataFrame:
    """Return each record's purchase time in UTC and the seller's time zone, with its parse status."""
    feed = open_tables(spark, source).read(ORDER_FEED)
    records = feed.select(
        "record_id",
        col("purchase_date").isNull().alias("missing"),
        read_feed_time("purchase_date").alias("purchased_utc"),
    ).distinct()
    purchased_utc = col("purchased_utc")
    status = first_match(
        {"missing": col("missing"), "unreadable": purchased_utc.isNull()}, "ok"
    )
    return records.select(
        "record_id",
        status.alias("status"),
        purchased_utc,
        to_site_time(purchased_utc, zone).alias("purchased_local"),
        site_time_text(purchased_utc, zone).alias("purchased_text"),
    )
