"""Readers for the nested settlement feed: pulls, pages and items.

A *pull* is the set of pages sharing a `group_id` and `pulled_at`. It is a full snapshot of the
settlement group, so only the latest pull is used. The header comes from its lowest `page_id`.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count_distinct,
    explode,
    flatten,
    inline,
    lit,
    max_by,
    min_by,
    posexplode,
    sort_array,
    struct,
)

from tillbook.functions.times import read_feed_time
from tillbook.operators.joins import fits_broadcast, lookup_join
from tillbook.storage.scratch import materialize

PULL_KEY = ("group_id", "pulled_at")

SALES_LIST = "shipment_events"
REFUND_LIST = "refund_events"
CHARGEBACK_LIST = "chargeback_events"
ADJUSTMENT_LIST = "adjustment_events"
ORDER_LISTS = (SALES_LIST, REFUND_LIST, CHARGEBACK_LIST)

COMPONENT_LISTS = ("charges", "fees", "promotions", "taxes_withheld")
ITEM_POSITION_COLUMNS = ("page_id", "event_list", "event_pos", "item_pos")

HEADER_COLUMNS = (
    "processing_status",
    "fund_transfer_status",
    "fund_transfer_date",
    "group_start",
    "group_end",
    "trace_id",
    "account_tail",
    "beginning_balance",
    "original_total",
)

# Paths to every currency field in a page.
CURRENCY_PATHS = (
    "beginning_balance.currency",
    "original_total.currency",
    *(
        f"{event_list}[].item_list[].{component}[].currency"
        for event_list in ORDER_LISTS
        for component in COMPONENT_LISTS
    ),
    "adjustment_events[].adjustment_amount.currency",
    "adjustment_events[].item_list[].per_unit_amount.currency",
    "adjustment_events[].item_list[].total_amount.currency",
    "service_fee_events[].fees[].currency",
    "ad_payment_events[].base_value.currency",
    "ad_payment_events[].tax_value.currency",
    "ad_payment_events[].transaction_value.currency",
)


def _flatten_path_sql(path: str) -> str:
    """Return SQL for a flat array of all values at a nested path, where `[]` marks each array.

    Null inner arrays are removed first, because `flatten` returns null if any of them is null.
    """
    expr, *nested_fields = path.split("[].")
    if not nested_fields:
        return f"array({expr})"
    for name in nested_fields[:-1]:
        expr = f"flatten(array_compact({expr}.{name}))"
    return f"coalesce({expr}.{nested_fields[-1]}, array())"


def _distinct_values(paths: Iterable[str]) -> Column:
    """Return a sorted array of the distinct non-null values at the given paths."""
    arrays_sql = ", ".join(map(_flatten_path_sql, paths))
    return F.expr(f"sort_array(array_compact(array_distinct(concat({arrays_sql}))))")


def latest_pulls(feed: DataFrame) -> DataFrame:
    """Return the typed header, `page_count` and `currencies` of each group's latest pull.

    Pages are reduced to their header and currency codes before the shuffle. If the caller
    doesn't use `currencies`, column pruning skips the event arrays entirely.
    """
    pulls = feed.groupBy(*PULL_KEY).agg(
        count_distinct("page_id").alias("page_count"),
        min_by(struct(*HEADER_COLUMNS), "page_id").alias("header"),
        collect_set(_distinct_values(CURRENCY_PATHS)).alias("codes"),
    )
    latest = pulls.groupBy("group_id").agg(
        *(
            max_by(name, "pulled_at").alias(name)
            for name in pulls.columns
            if name != "group_id"
        )
    )
    return latest.select(
        *PULL_KEY,
        "page_count",
        "header.processing_status",
        col("header.fund_transfer_status").alias("transfer_status"),
        read_feed_time("header.fund_transfer_date").alias("fund_transfer_dt"),
        read_feed_time("header.group_start").alias("event_start_dt"),
        read_feed_time("header.group_end").alias("event_end_dt"),
        "header.trace_id",
        "header.account_tail",
        col("header.beginning_balance.amount").alias("beginning_balance"),
        col("header.original_total.amount").alias("total"),
        col("header.original_total.currency").alias("header_currency"),
        sort_array(array_distinct(flatten("codes"))).alias("currencies"),
    )


def get_pages_for_pulls(feed: DataFrame, pulls: DataFrame) -> DataFrame:
    """Return the pages of the given pulls, deduplicated by `page_id`.

    If the pull keys are small enough to broadcast, pages are filtered before any shuffle.
    Otherwise the wide rows are shuffled once, by `page_id`, which avoids skew from large groups.
    """
    keys = pulls.select(*PULL_KEY)
    if not fits_broadcast(keys):
        # Spark overestimates sizes after an aggregate or filter. Materialize for an accurate size.
        keys = materialize(keys)
    if fits_broadcast(keys):
        return feed.join(keys, list(PULL_KEY), "left_semi").dropDuplicates(["page_id"])
    page_ids = lookup_join(
        feed.select("page_id", *PULL_KEY),
        keys,
        PULL_KEY,
        "left_semi",
        spread_by=["page_id"],
    )
    return feed.join(page_ids.select("page_id"), "page_id", "left_semi").dropDuplicates(
        ["page_id"]
    )


def get_latest_pages(feed: DataFrame) -> DataFrame:
    """Return the deduplicated pages of each group's latest pull."""
    return get_pages_for_pulls(
        feed, feed.groupBy("group_id").agg(F.max("pulled_at").alias("pulled_at"))
    )


def order_items(pages: DataFrame) -> DataFrame:
    """Return one row per sale, refund or chargeback item, with its event fields and position."""
    event_lists = array(
        *(
            struct(lit(name).alias("event_list"), col(name).alias("events"))
            for name in ORDER_LISTS
        )
    )
    return (
        pages.select("page_id", "group_id", inline(event_lists))
        .select("*", posexplode("events").alias("event_pos", "event"))
        .select("page_id", "group_id", "event_list", "event_pos", "event.*")
        .select("*", posexplode("item_list").alias("item_pos", "item"))
        .select(
            *ITEM_POSITION_COLUMNS,
            "group_id",
            "order_id",
            "marketplace_name",
            "posted_date",
            "item.*",
        )
    )


def explode_adjustment_items(pages: DataFrame) -> DataFrame:
    """Return one row per adjustment item, with its event fields and position."""
    return (
        pages.select(
            "page_id",
            "group_id",
            posexplode(ADJUSTMENT_LIST).alias("event_pos", "event"),
        )
        .select("page_id", "group_id", "event_pos", "event.*")
        .select("*", posexplode("item_list").alias("item_pos", "item"))
        .withColumn("event_list", lit(ADJUSTMENT_LIST))
        .select(
            *ITEM_POSITION_COLUMNS,
            "group_id",
            "adjustment_type",
            "posted_date",
            "item.*",
        )
    )


def extract_skus(feed: DataFrame) -> DataFrame:
    """Return every `sku` referenced by an item in the feed, deduplicated within each page."""
    paths = (
        f"{event_list}[].item_list[].seller_sku"
        for event_list in (*ORDER_LISTS, ADJUSTMENT_LIST)
    )
    return feed.select(explode(_distinct_values(paths)).alias("sku"))
