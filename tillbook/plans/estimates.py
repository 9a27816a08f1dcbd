"""Approximate dashboard metrics that shuffle kilobyte-sized sketches instead of full rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
    year,
)

from tillbook.functions.ledger import gross_sales, is_sale
from tillbook.functions.money import cents, from_cents
from tillbook.functions.times import format_month, truncate_to_month
from tillbook.operators.frequent import find_frequent_items
from tillbook.schemas import LEDGER
from tillbook.sources.tables import TableSource, open_tables
from tillbook.vocabulary import NO_ORDER

# 2^14 registers give a standard error of 0.8%.
HLL_LOG_REGISTERS = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# Sketch error is below 0.05%, so SKUs with a share of at least 0.2% are always included
# and those below 0.1% never are.
BEST_SELLER_SHARE = 0.0015


def _read_dated_events(spark: SparkSession, source: TableSource) -> DataFrame:
    return open_tables(spark, source).read(LEDGER).filter(col("posted_dt").isNotNull())


def approx_order_counts(spark: SparkSession, source: TableSource) -> DataFrame:
    """Estimate distinct order counts per month, per year and overall.

    The ledger is scanned once to build monthly HyperLogLog sketches, which are then merged for
    the yearly and overall estimates.
    """
    monthly_sketches = (
        _read_dated_events(spark, source)
        .filter(col("source_order_id") != NO_ORDER)
        .groupBy(truncate_to_month("posted_dt").alias("month"))
        .agg(
            count("*").alias("events"),
            hll_sketch_agg(xxhash64("source_order_id"), HLL_LOG_REGISTERS).alias(
                "orders"
            ),
        )
    )
    periods = array(format_month("month"), date_format("month", "yyyy"), lit("all"))
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("events").alias("event_count"),
            hll_sketch_estimate(hll_union_agg("orders")).alias("order_estimate"),
        )
    )


def approx_order_value_quantiles(spark: SparkSession, source: TableSource) -> DataFrame:
    """Estimate the median and upper percentiles of order value by month of each order's first sale."""
    orders = (
        _read_dated_events(spark, source)
        .filter(is_sale())
        .groupBy("source_order_id")
        .agg(
            F.min("posted_dt").alias("first_sale"),
            F.sum(cents(gross_sales())).alias("value"),
        )
    )
    monthly_quantiles = orders.groupBy(
        truncate_to_month("first_sale").alias("month")
    ).agg(
        count("*").alias("order_count"),
        percentile_approx("value", list(QUANTILES.values()), QUANTILE_ACCURACY).alias(
            "values"
        ),
    )
    return monthly_quantiles.select(
        format_month("month").alias("month"),
        "order_count",
        *(
            from_cents(col("values")[index]).alias(name)
            for index, name in enumerate(QUANTILES)
        ),
    )


def approx_best_sellers(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return each year's most frequently ordered SKUs with estimated counts."""
    sales = _read_dated_events(spark, source).filter(is_sale())
    return find_frequent_items(
        sales, year("posted_dt"), col("sku"), BEST_SELLER_SHARE
    ).select(
        col("group").alias("year"),
        col("item").alias("sku"),
        col("row_count").alias("year_events"),
        col("estimate").alias("event_estimate"),
    )
