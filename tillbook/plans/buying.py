"""Purchasing reports: recent margins, sales velocity and weeks of stock cover."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    datediff,
    greatest,
    least,
    lit,
    try_divide,
)

from tillbook import defaults
from tillbook.functions.columns import sum_columns, fill_null
from tillbook.functions.ledger import net_units
from tillbook.functions.money import money
from tillbook.functions.times import ONE_MICROSECOND, truncate_to_date
from tillbook.operators.costing import Bounds, get_costs_as_of, join_costs
from tillbook.operators.joins import fits_broadcast, lookup_join
from tillbook.plans.inventory import onhand_latest
from tillbook.plans.profit import (
    MARGIN_COMPONENTS,
    sum_margin_components,
    order_count,
    build_statement_columns,
)
from tillbook.schemas import ACTIVE_SOURCES, LEDGER, MONEY_TOTAL, SKU_COSTS, SKUS
from tillbook.sources.tables import TableSource, Tables, open_tables
from tillbook.storage.scratch import materialize

VELOCITY_DAYS = 180
COVER_DAYS = 56

# Defaults for values that are missing from the stock snapshot.
NO_STOCK_DEFAULTS = {"source_name": "N/A", "condition_name": "N/A", "quantity": 0}


def _read_recent_events(tables: Tables, now: datetime) -> DataFrame:
    return tables.read_period(LEDGER, now - timedelta(VELOCITY_DAYS) + ONE_MICROSECOND)


def _aggregate_recent_metrics(
    tables: Tables, now: datetime, bounds: Bounds, *keys: str
) -> DataFrame:
    return (
        join_costs(
            _read_recent_events(tables, now), tables.read(SKU_COSTS), bounds=bounds
        )
        .groupBy(*keys)
        .agg(
            F.min("posted_dt").alias("oldest_order"),
            order_count(),
            F.sum(net_units()).alias("unit_count"),
            *sum_margin_components(),
        )
    )


def _with_stock_cover(
    metrics: DataFrame,
    stock: DataFrame,
    selling_days: Column,
    *leading_cols: Column | str,
) -> DataFrame:
    """Return one row per SKU stock line with the SKU's full metrics, sorted by ascending margin.

    Events are aggregated before the join to stock lines, so the fan-out does not double count them.
    """
    stock_lines = (
        stock.select("sku", *NO_STOCK_DEFAULTS).fillna(NO_STOCK_DEFAULTS).distinct()
    )
    if not fits_broadcast(stock_lines):
        metrics = materialize(metrics)
    velocity = try_divide(col("unit_count") * 7, selling_days)
    return (
        lookup_join(metrics, stock_lines, ["sku"], "left", spread_by=["oldest_order"])
        .fillna(NO_STOCK_DEFAULTS)
        .orderBy(sum_columns(MARGIN_COMPONENTS))
        .select(
            *leading_cols,
            "oldest_order",
            velocity.alias("weekly_velocity"),
            try_divide("quantity", velocity).alias("woc"),
            "order_count",
            "unit_count",
            *build_statement_columns(MARGIN_COMPONENTS, "contrib_margin"),
        )
    )


def sku_pl_180d(
    spark: SparkSession,
    source: TableSource,
    *,
    now: datetime = defaults.REPORT_TIME,
    bounds: Bounds = "strict",
) -> DataFrame:
    """Report margin, weekly velocity and weeks of cover (`woc`) for active SKUs over 180 days.

    Velocity is measured from the SKU's oldest order in that window, so it isn't understated for
    new products.
    """
    tables = open_tables(spark, source)
    active_skus = (
        tables.read(ACTIVE_SOURCES)
        .filter("active")
        .select("sku", col("active").alias("is_active"))
    )
    metrics = _aggregate_recent_metrics(tables, now, bounds, "sku").join(
        active_skus, "sku"
    )
    selling_days = least(
        datediff(lit(now.date()), truncate_to_date("oldest_order")), lit(VELOCITY_DAYS)
    )
    return _with_stock_cover(
        metrics,
        onhand_latest(spark, tables),
        selling_days,
        "sku",
        *NO_STOCK_DEFAULTS,
        "is_active",
    )


def new_buy(
    spark: SparkSession,
    source: TableSource,
    *,
    now: datetime = defaults.REPORT_TIME,
    bounds: Bounds = "strict",
) -> DataFrame:
    """Report stock value, velocity, weeks of cover and margin per SKU and unit cost (180 days)."""
    tables = open_tables(spark, source)
    metrics = _aggregate_recent_metrics(tables, now, bounds, "sku", "cost")
    stock_value = money(col("quantity") * col("cost")).alias("value")
    stock = onhand_latest(spark, tables)
    return _with_stock_cover(
        metrics,
        stock,
        lit(VELOCITY_DAYS),
        "sku",
        "cost",
        *NO_STOCK_DEFAULTS,
        stock_value,
    )


def _ceil_div(dividend: Column, divisor: Column) -> Column:
    """Return the ceiling division of positive integers, without floating-point arithmetic."""
    return call_function("div", dividend + divisor - 1, divisor)


def reorder_plan(
    spark: SparkSession,
    source: TableSource,
    *,
    now: datetime = defaults.REPORT_TIME,
    cover_days: int = COVER_DAYS,
) -> DataFrame:
    """Report the whole cases to order per active SKU to last `cover_days` at recent velocity."""
    tables = open_tables(spark, source)
    demand = (
        _read_recent_events(tables, now)
        .groupBy("sku")
        .agg(F.sum(net_units()).alias("net_units"))
    )
    products = (
        tables.read(SKUS)
        .filter("active_source.active")
        .select(
            "sku",
            "vendor_name",
            fill_null("realtime_inventory.quantity_total", 0).alias("stock"),
            greatest("case_pack.pack_size", lit(1)).alias("pack_size"),
        )
    )
    needed_units = _ceil_div(col("net_units") * cover_days, lit(VELOCITY_DAYS)) - col(
        "stock"
    )
    case_count = _ceil_div(needed_units, col("pack_size"))
    return (
        demand.join(products, "sku")
        .filter((col("net_units") > 0) & (needed_units > 0))
        .join(get_costs_as_of(tables.read(SKU_COSTS), now.date()), "sku", "left")
        .select(
            "sku",
            "vendor_name",
            "net_units",
            "stock",
            needed_units.alias("needed_units"),
            "pack_size",
            case_count.alias("case_count"),
            (case_count * col("pack_size") * col("cost"))
            .cast(MONEY_TOTAL)
            .alias("order_value"),
        )
    )
