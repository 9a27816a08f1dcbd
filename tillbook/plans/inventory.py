"""Inventory reports: on-hand stock, valuation and stockouts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, desc, max_by, when

from tillbook import defaults
from tillbook.functions.money import money_sum
from tillbook.functions.times import hours_since_epoch, seconds_between
from tillbook.operators.costing import get_costs_as_of
from tillbook.operators.running import with_running_aggregates
from tillbook.schemas import INVENTORY_FEED, ONHAND_REPORTS, SKU_COSTS, SKUS
from tillbook.sources.inventory_feed import parse_stock_polls
from tillbook.sources.tables import TableSource, open_tables
from tillbook.vocabulary import UNKNOWN_PLACEHOLDER

NO_SUPPLY, UNDER_WAY, IN_STOCK = range(3)


def onhand_latest(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return the rows of the latest inventory snapshot."""
    reports = open_tables(spark, source).read(ONHAND_REPORTS)
    return reports.filter(
        col("report_date") == reports.agg(F.max("report_date")).scalar()
    )


def inventory_valuation(
    spark: SparkSession, source: TableSource, *, now: datetime = defaults.REPORT_TIME
) -> DataFrame:
    """Value current stock by vendor using costs as of `now`, and count units with no valid cost."""
    tables = open_tables(spark, source)
    cost = col("cost")
    units = col("quantity_total")
    return (
        tables.read(SKUS)
        .select("sku", "vendor_name", "realtime_inventory.*")
        .filter(units > 0)
        .fillna(UNKNOWN_PLACEHOLDER, "vendor_name")
        .join(get_costs_as_of(tables.read(SKU_COSTS), now.date()), "sku", "left")
        .groupBy("vendor_name")
        .agg(
            count("*").alias("sku_count"),
            F.sum(units).alias("units"),
            money_sum(cost * units).alias("total_value"),
            money_sum(cost * col("quantity_instock")).alias("instock_value"),
            F.sum(when(cost.isNull(), units).otherwise(0)).alias("uncosted_units"),
        )
    )


def stockout_spells(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return each SKU's out-of-stock periods and whether replenishment was inbound during each.

    Consecutive out-of-stock polls share the same next in-stock poll, so its timestamp serves as
    both the grouping key and the end of the period.
    """
    stock_level = when(col("quantity_instock") > 0, IN_STOCK).otherwise(
        when(col("quantity_total") > 0, UNDER_WAY).otherwise(NO_SUPPLY)
    )
    polls = (
        parse_stock_polls(open_tables(spark, source).read(INVENTORY_FEED))
        .groupBy("sku", "polled_at")
        .agg(max_by(stock_level, "record_id").alias("level"))
    )
    in_stock = col("level") == IN_STOCK
    polls_with_end_time = with_running_aggregates(
        polls,
        ["sku"],
        -hours_since_epoch("polled_at"),
        [desc("polled_at")],
        ended_at=(F.min, when(in_stock, col("polled_at"))),
    )
    stockouts = (
        polls_with_end_time.filter(~in_stock)
        .groupBy("sku", "ended_at")
        .agg(
            F.min("polled_at").alias("started_at"),
            count("*").alias("poll_count"),
            bool_or(col("level") == UNDER_WAY).alias("had_supply"),
        )
    )
    duration = (
        seconds_between("started_at", "ended_at")
        .cast("bigint")
        .alias("duration_seconds")
    )
    return stockouts.select(
        "sku", "started_at", "ended_at", duration, "poll_count", "had_supply"
    )
