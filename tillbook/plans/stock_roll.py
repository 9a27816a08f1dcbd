"""Stock roll-forward: reconcile consecutive snapshots against receipts, sales and refunds."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    get,
    lag,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    when,
)

from tillbook.functions.columns import fill_null
from tillbook.functions.ledger import is_refund, is_sale
from tillbook.functions.times import EPOCH, truncate_to_date
from tillbook.operators.unions import union_by_name
from tillbook.schemas import INBOUND_FEED, LEDGER, ONHAND_REPORTS, POLL_ORDER
from tillbook.sources.inbound_feed import explode_items, with_parsed_items
from tillbook.sources.tables import TableSource, Tables, open_tables

STOCK_FLOW_COLUMNS = ("received", "sold", "refunded")


def _snapshot_period_index(day: Column, snapshot_dates: Column) -> Column:
    """Count the snapshots on or before `day`. Period 1 starts at the first snapshot."""
    return size(F.filter(snapshot_dates, lambda start: start <= day)).alias("period")


def _compute_period_receipts(feed: DataFrame, snapshot_dates: Column) -> DataFrame:
    """Compute the units `received` per shipment line and period.

    Polls report running totals, so a period's receipts are its last total minus the previous
    period's. The window therefore processes one row per period, however often a line was polled.
    """
    records = with_parsed_items(
        feed.dropna(subset="shipment_id").dropDuplicates(["record_id"])
    )
    line_key = ["shipment_id", "sku"]
    previous_total = lag("total", default=0).over(
        Window.partitionBy(line_key).orderBy("period")
    )
    return (
        explode_items(records)
        .dropna(subset=["sku", "quantity_received"])
        .groupBy(*line_key, *POLL_ORDER)
        .agg(F.sum("quantity_received").alias("total"))
        .groupBy(
            *line_key,
            _snapshot_period_index(truncate_to_date("polled_at"), snapshot_dates),
        )
        .agg(max_by("total", struct(*POLL_ORDER)).alias("total"))
        .select("sku", "period", (col("total") - previous_total).alias("received"))
    )


def _compute_period_sales(
    tables: Tables, iso_dates: list[str], snapshot_dates: Column
) -> DataFrame:
    """Compute units sold and refunded, reading the ledger only from the first to last snapshot."""
    snapshot_times = [datetime.fromisoformat(day) for day in iso_dates] or [EPOCH]
    return (
        tables.read_period(
            LEDGER, snapshot_times[0], snapshot_times[-1] + timedelta(days=1)
        )
        .groupBy("sku", truncate_to_date("posted_dt").alias("day"))
        .agg(
            F.sum(when(is_sale(), col("quantity"))).alias("sold"),
            F.sum(when(is_refund(), col("quantity"))).alias("refunded"),
        )
        .select(
            "sku",
            _snapshot_period_index(col("day"), snapshot_dates),
            "sold",
            "refunded",
        )
    )


def reconcile_stock(spark: SparkSession, source: TableSource) -> DataFrame:
    """Roll each SKU's stock forward between consecutive snapshots and report the variance.

    `unexplained` is closing stock minus expected stock (opening + received + refunded - sold).
    A SKU has a row for a period only if it appears in both snapshots.
    """
    tables = open_tables(spark, source)
    reports = tables.read(ONHAND_REPORTS).dropna(subset="report_date")
    # Safe to collect to the driver: there is at most one snapshot per calendar day.
    (iso_dates,) = reports.agg(
        sort_array(collect_set("report_date")).cast("array<string>")
    ).first()
    snapshot_dates = lit(iso_dates).cast("array<date>")

    period = _snapshot_period_index(col("report_date"), snapshot_dates)
    stock_levels = (
        reports.dropna(subset="sku")
        .distinct()
        .groupBy("sku", "report_date")
        .agg(fill_null(F.sum("quantity"), 0).alias("units"))
    )
    movements = union_by_name(
        [
            stock_levels.select("sku", period, col("units").alias("opening")),
            stock_levels.select(
                "sku", (period - 1).alias("period"), col("units").alias("closing")
            ),
            _compute_period_receipts(tables.read(INBOUND_FEED), snapshot_dates),
            _compute_period_sales(tables, iso_dates, snapshot_dates),
        ]
    )
    return (
        movements.groupBy("sku", "period")
        .agg(
            *(F.sum(level).alias(level) for level in ("opening", "closing")),
            *(fill_null(F.sum(flow), 0).alias(flow) for flow in STOCK_FLOW_COLUMNS),
        )
        .dropna()
        .select(
            "sku",
            get(snapshot_dates, col("period") - 1).alias("period_start"),
            get(snapshot_dates, col("period")).alias("period_end"),
            "opening",
            *STOCK_FLOW_COLUMNS,
            "closing",
            expr("closing - (opening + received + refunded - sold)").alias(
                "unexplained"
            ),
        )
    )
