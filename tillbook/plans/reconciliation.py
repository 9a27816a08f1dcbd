"""Reconcile the ledger against marketplace figures and check its internal consistency."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit, struct, when

from tillbook.functions.columns import sum_columns, first_match, fill_null
from tillbook.functions.ledger import ORDER_LINE_KEY, is_refund, is_sale, net_units
from tillbook.functions.money import cents, from_cents
from tillbook.functions.times import truncate_to_date, hours_since_epoch
from tillbook.loaders.settlements import (
    validate_events,
    validate_expenses,
    quarantine_reason,
)
from tillbook.operators.joins import lookup_join
from tillbook.operators.running import with_running_aggregates
from tillbook.operators.settlements import (
    EVENT_KEY,
    EXPENSE_KEY,
    alias_group_id,
    with_group_totals,
)
from tillbook.operators.unions import union_by_name
from tillbook.schemas import (
    AMOUNTS,
    EXPENSE_EVENTS,
    FINANCIAL_FEED,
    GROUPS,
    LEDGER,
    ORDER_FEED,
)
from tillbook.sources.financial_feed import latest_pulls, get_pages_for_pulls
from tillbook.sources.order_feed import get_latest_orders, ordered_units, with_items
from tillbook.sources.tables import TableSource, open_tables
from tillbook.storage.scratch import ScratchSpace, materialize
from tillbook.vocabulary import CLOSED_GROUP_STATUS


def reconcile_settlements(spark: SparkSession, source: TableSource) -> DataFrame:
    """Compare each settlement's stated total with its opening balance plus events and expenses."""
    tables = open_tables(spark, source)
    groups = tables.read(GROUPS).withColumnRenamed("id", "feg_id")
    difference = col("total") - sum_columns(
        ["beginning_balance", "event_total", "expense_total"]
    )
    return with_group_totals(
        groups, tables.read(LEDGER), tables.read(EXPENSE_EVENTS)
    ).select(
        "feg_id",
        col("total").alias("stated_total"),
        "event_total",
        "expense_total",
        difference.alias("difference"),
        "bad_total_events",
        ((difference == 0) & (col("bad_total_events") == 0)).alias("balanced"),
    )


def _diff_by_key(
    stored: DataFrame,
    incoming: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return the keys a reload would change, with the `change` type and the delta in `cents`."""
    side = col("side")
    row = struct(*value_cols, cents("total").alias("cents"))
    change_type = first_match(
        {
            "added": F.min(side) == 1,
            "withdrawn": F.max(side) == -1,
            "restated": (F.sum(side) != 0) | (F.min(row) != F.max(row)),
        }
    )
    valid = incoming.filter(col("fault").isNull())
    return (
        union_by_name(
            [stored.withColumn("side", lit(-1)), valid.withColumn("side", lit(1))]
        )
        .groupBy(*key_cols)
        .agg(change_type.alias("change"), F.sum(side * cents("total")).alias("cents"))
        .filter(col("change").isNotNull())
    )


def restated_closed_groups(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return the closed settlements that a forced reload would change or quarantine.

    A normal load skips closed groups, so marketplace restatements would otherwise go undetected.
    Stored rows are compared with what a reload would write, so lines that fail validation are
    ignored. Lines are keyed by order, event type and SKU. A pull with a `quarantine` reason would
    write nothing, so it reports no changes.
    """
    tables = open_tables(spark, source)
    feed = tables.read(FINANCIAL_FEED)
    closed = alias_group_id(tables.read(GROUPS)).filter(
        col("processing_status") == CLOSED_GROUP_STATUS
    )
    closed = closed.select(
        "group_id", col("id").alias("feg_id"), col("total").alias("stated")
    )
    pulls = materialize(
        latest_pulls(feed)
        .join(closed, "group_id")
        .withColumn("quarantine", quarantine_reason())
    )
    valid_pulls = pulls.filter(col("quarantine").isNull())
    pages = get_pages_for_pulls(feed, valid_pulls)
    group_ids = valid_pulls.select("group_id", "feg_id")
    stored_events, stored_expenses = (
        lookup_join(tables.read(table), group_ids, ["feg_id"], spread_by=["id"])
        for table in (LEDGER, EXPENSE_EVENTS)
    )

    feed_events = validate_events(
        tables, pages, group_ids.select("feg_id"), ScratchSpace(spark)
    )
    event_value_cols = ("posted_dt", "marketplace", "quantity", *AMOUNTS)
    change_types = {
        f"lines_{change}": change for change in ("added", "withdrawn", "restated")
    }
    line_diff = _diff_by_key(
        stored_events, feed_events, EVENT_KEY, event_value_cols
    ).groupBy("group_id")
    line_diff = line_diff.agg(
        *(
            count_if(col("change") == change).alias(name)
            for name, change in change_types.items()
        ),
        F.sum("cents").alias("total_change"),
    )
    expense_diff = _diff_by_key(
        stored_expenses,
        validate_expenses(pages, valid_pulls),
        EXPENSE_KEY,
        ["description"],
    )
    expense_diff = expense_diff.groupBy("group_id").agg(
        count("*").alias("expenses_changed"), F.sum("cents").alias("expense_change")
    )
    stated_change = when(col("quarantine").isNull(), cents("total") - cents("stated"))
    count_cols = (*change_types, "expenses_changed")
    amount_cols = ("total_change", "expense_change", "stated_total_change")
    has_changes = (sum_columns(count_cols) > 0) | (col("stated_total_change") != 0)
    return (
        pulls.withColumn("stated_total_change", stated_change)
        .join(line_diff, "group_id", "left")
        .join(expense_diff, "group_id", "left")
        .fillna(0, list(count_cols))
        .filter(has_changes | col("quarantine").isNotNull())
        .select(
            "group_id",
            *count_cols,
            *(from_cents(c).alias(c) for c in amount_cols),
            "quarantine",
        )
    )


def match_orders_to_settlements(spark: SparkSession, source: TableSource) -> DataFrame:
    """Join each feed order to its settled units and total to find unpaid or partly paid orders."""
    tables = open_tables(spark, source)
    latest_orders = with_items(
        get_latest_orders(tables.read(ORDER_FEED), "order_status", "items_xml")
    )
    orders = latest_orders.select(
        "order_id", "order_status", ordered_units().alias("ordered_units")
    )
    settled = (
        tables.read(LEDGER)
        .filter(is_sale())
        .groupBy(col("source_order_id").alias("order_id"))
        .agg(F.sum("quantity").alias("units"), F.sum(cents("total")).alias("cents"))
    )
    is_unsettled = col("units").isNull()
    status = first_match(
        {
            "unsettled": is_unsettled & (col("order_status") == "Shipped"),
            "not_due": is_unsettled,
            "unchecked": col("ordered_units").isNull(),
            "settled": col("ordered_units") == col("units"),
        },
        otherwise="units_differ",
    )
    return orders.join(settled, "order_id", "left").select(
        *orders.columns,
        fill_null("units", 0).alias("settled_units"),
        from_cents("cents").alias("settled_total"),
        status.alias("match_status"),
    )


def match_refunds_to_orders(spark: SparkSession, source: TableSource) -> DataFrame:
    """Match each refund to the latest prior sale of its order and SKU, and flag over-refunds.

    This as-of join is implemented as a running maximum over each order line's timestamps, which
    avoids a many-to-many join between the line's sales and refunds.
    """
    ledger = open_tables(spark, source).read(LEDGER)
    refunds = materialize(
        ledger.filter(is_refund()).select("id", *ORDER_LINE_KEY, "posted_dt")
    )
    events = lookup_join(
        ledger.filter(is_sale() | is_refund()),
        refunds.select(*ORDER_LINE_KEY).distinct(),
        ORDER_LINE_KEY,
        "left_semi",
        spread_by=["id"],
    )
    as_of_key = (*ORDER_LINE_KEY, "posted_dt")
    dated_sale_id = when(is_sale() & col("posted_dt").isNotNull(), col("id"))
    totals_by_timestamp = materialize(
        events.groupBy(*as_of_key).agg(
            F.max(dated_sale_id).alias("sale_id"), F.sum(net_units()).alias("units")
        )
    )
    running_aggs = with_running_aggregates(
        totals_by_timestamp,
        ORDER_LINE_KEY,
        hours_since_epoch("posted_dt"),
        ["posted_dt"],
        sale=(F.max, when(col("sale_id").isNotNull(), struct("posted_dt", "sale_id"))),
        kept=(F.sum, col("units")),
    )
    return lookup_join(
        refunds, running_aggs, as_of_key, spread_by=["id"], null_safe=True
    ).select(
        "id",
        *ORDER_LINE_KEY,
        "sale.sale_id",
        datediff(
            truncate_to_date("posted_dt"), truncate_to_date("sale.posted_dt")
        ).alias("days_after"),
        (col("kept_overall") < 0).alias("over_refunded"),
    )
