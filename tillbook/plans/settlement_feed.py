"""Read-only views of the settlement feed at each stage of the loader."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    concat,
    count,
    count_distinct,
    inline,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from tillbook import defaults
from tillbook.functions.columns import fill_null_array
from tillbook.functions.money import money, money_sum
from tillbook.functions.times import timestamp_literal
from tillbook.operators.classify import classify_item_amounts, is_named
from tillbook.operators.settlements import (
    EVENT_KEY,
    alias_group_id,
    find_conflicting_keys,
    build_expense_rows,
    build_ledger_rows,
    has_mixed_currencies,
    with_duplicate_reason,
)
from tillbook.schemas import AMOUNTS, FINANCIAL_FEED, GROUPS
from tillbook.sources.financial_feed import (
    ITEM_POSITION_COLUMNS,
    get_latest_pages,
    latest_pulls,
    order_items,
)
from tillbook.sources.tables import TableSource, open_tables
from tillbook.sources.windows import resolve_feed_window
from tillbook.storage.scratch import materialize


def _read_financial_feed(spark: SparkSession, source: TableSource) -> DataFrame:
    return open_tables(spark, source).read(FINANCIAL_FEED)


def select_feed_window(
    spark: SparkSession,
    source: TableSource,
    *,
    requests: Sequence[tuple[str, str]] = defaults.BACKFILL_REQUESTS,
    now: datetime = defaults.BACKFILL_TIME,
) -> DataFrame:
    """Return the settlement groups covered by each (start date, duration) backfill request."""

    def match_request(start: str, duration: str) -> Column:
        window = resolve_feed_window(now, start, duration=duration)
        request = struct(
            lit(duration).alias("duration"),
            timestamp_literal(window.start).alias("window_start"),
            timestamp_literal(window.end).alias("window_end"),
        )
        return when(window.holds("event_start_dt"), request)

    matching_requests = array_compact(
        array(*(match_request(*request) for request in requests))
    )
    return (
        latest_pulls(_read_financial_feed(spark, source))
        .select(
            "group_id",
            col("event_start_dt").alias("group_start"),
            "page_count",
            inline(matching_requests),
        )
        .select(
            "duration",
            "group_id",
            "window_start",
            "window_end",
            "group_start",
            "page_count",
        )
    )


def classify_feed_items(spark: SparkSession, source: TableSource) -> DataFrame:
    """Classify the amounts of each sale, refund and chargeback item into ledger columns."""
    return classify_item_amounts(
        order_items(get_latest_pages(_read_financial_feed(spark, source)))
    ).select(
        *ITEM_POSITION_COLUMNS,
        "group_id",
        "order_id",
        "seller_sku",
        "quantity",
        *(money(name).alias(name) for name in (*AMOUNTS, "total")),
    )


def fee_type_summary(spark: SparkSession, source: TableSource) -> DataFrame:
    """Summarize charges and fees by type. Types that aren't `known` map to a catch-all column."""
    is_charge = col("pos") < col("charge_count")
    entries = order_items(get_latest_pages(_read_financial_feed(spark, source))).select(
        "event_list",
        "group_id",
        size(fill_null_array("charges")).alias("charge_count"),
        posexplode(concat(fill_null_array("charges"), fill_null_array("fees"))).alias(
            "pos", "entry"
        ),
    )
    return entries.groupBy(
        "event_list",
        when(is_charge, "charge").otherwise("fee").alias("kind"),
        "entry.type",
        "entry.currency",
        when(is_charge, is_named("charges")).otherwise(is_named("fees")).alias("known"),
    ).agg(
        count("*").alias("entry_count"),
        count_distinct("group_id").alias("group_count"),
        money_sum("entry.amount").alias("amount"),
    )


def compress_shipment_events(spark: SparkSession, source: TableSource) -> DataFrame:
    """Aggregate the feed into one ledger row per group, order, event type and SKU."""
    return build_ledger_rows(get_latest_pages(_read_financial_feed(spark, source)))


def compress_expense_events(spark: SparkSession, source: TableSource) -> DataFrame:
    """Aggregate service fees, ad payments and itemless adjustments by group, time and type."""
    feed = _read_financial_feed(spark, source)
    return build_expense_rows(get_latest_pages(feed), latest_pulls(feed))


def mixed_currency_groups(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return the groups whose latest pull mixes currencies, which the loader will quarantine."""
    return (
        latest_pulls(_read_financial_feed(spark, source))
        .filter(has_mixed_currencies())
        .select(
            "group_id",
            "header_currency",
            size("currencies").alias("currency_count"),
            array_join("currencies", ",").alias("currencies"),
        )
    )


def reject_duplicate_events(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return the feed rows a forced load would reject as duplicates of another group's rows."""
    tables = open_tables(spark, source)
    feed = tables.read(FINANCIAL_FEED)
    feed_group_ids = feed.select("group_id").distinct()
    groups = alias_group_id(tables.read(GROUPS)).join(
        feed_group_ids, "group_id", "left_semi"
    )
    replaced_ids = groups.select(col("id").alias("feg_id"))
    ledger_rows = build_ledger_rows(get_latest_pages(feed))
    candidates = materialize(ledger_rows.select(*EVENT_KEY, "posted_dt", "total"))
    flagged = with_duplicate_reason(
        candidates, find_conflicting_keys(candidates, tables, replaced_ids)
    )
    return flagged.filter(col("duplicate").isNotNull()).withColumnRenamed(
        "duplicate", "reason"
    )
