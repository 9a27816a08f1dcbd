"""Predict which sales will be refunded.

A sale's refund probability is the base rate of its size class multiplied by a per-SKU factor. The
factor is an actuarial credibility estimate: the SKU's ratio of observed to expected refunds, shrunk
towards its vendor's factor, more strongly for SKUs with few sales. The between-SKU variance, which
determines the amount of shrinkage, is also estimated from the data.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, least, lit, try_divide

from tillbook import defaults
from tillbook.functions.columns import fill_null
from tillbook.functions.ledger import ORDER_LINE_KEY, is_refund, is_sale
from tillbook.functions.times import timestamp_literal, in_period
from tillbook.operators.joins import lookup_join
from tillbook.schemas import CATALOG, LEDGER
from tillbook.sources.tables import TableSource, open_tables
from tillbook.storage.scratch import materialize

# Sales of this many units or more share one rate.
MAX_SIZE_CLASS = 3

# The prior refund rate and its weight, as an equivalent number of sales.
PRIOR_RATE = 0.05
PRIOR_SALES = 20

# Number of fully credible SKUs at which a vendor's observed factor gets 50% weight.
VENDOR_PRIOR_SKUS = 20

# Bounds on the estimated variance of the SKU factors.
MIN_VARIANCE, MAX_VARIANCE = 0.02, 4.0


def _size_class() -> Column:
    """Return the zero-based index of a sale's size class."""
    return least(greatest("quantity", lit(1)), lit(MAX_SIZE_CLASS)) - 1


def _with_refund_label(sales: DataFrame, refunded_lines: DataFrame) -> DataFrame:
    refund_flags = refunded_lines.select(*ORDER_LINE_KEY, lit(True).alias("refunded"))
    joined = lookup_join(sales, refund_flags, ORDER_LINE_KEY, "left", spread_by=["id"])
    return joined.fillna(False, "refunded")


def _refund_rates_by_size(sku_size_counts: DataFrame) -> Column:
    """Return an array literal of smoothed refund rates, indexed by size class."""
    totals = (
        sku_size_counts.groupBy("size").agg(F.sum("refunds"), F.sum("sales")).collect()
    )
    counts_by_size = {size: (refunds, sales) for size, refunds, sales in totals}
    counts = [counts_by_size.get(size, (0, 0)) for size in range(MAX_SIZE_CLASS)]

    def smoothed_rate(refunds: int, sales: int, prior: float) -> float:
        return (refunds + PRIOR_SALES * prior) / (sales + PRIOR_SALES)

    overall_rate = smoothed_rate(*map(sum, zip(*counts, strict=True)), PRIOR_RATE)
    return lit([smoothed_rate(*count, overall_rate) for count in counts])


def _estimate_prior_strength(skus: DataFrame) -> float:
    """Estimate the expected refund count that gives a SKU 50% credibility (method of moments)."""
    refunds = col("refunds")
    expected = col("expected")
    weight = 1 / (1 + expected) ** 2
    excess_variance = F.sum(weight * ((refunds - expected) ** 2 - refunds))
    (variance,) = skus.agg(
        try_divide(excess_variance, F.sum(weight * expected**2))
    ).first()
    return 1 / min(max(variance or 0, MIN_VARIANCE), MAX_VARIANCE)


def _estimate_sku_factors(
    sku_size_counts: DataFrame, rates: Column, catalog: DataFrame
) -> DataFrame:
    """Estimate the refund `factor` of every SKU that has sales or is in the catalog."""
    refunds = col("refunds")
    expected = col("expected")
    sku_totals = sku_size_counts.groupBy("sku").agg(
        F.sum(refunds).alias("refunds"),
        F.sum(col("sales") * rates[col("size")]).alias("expected"),
    )
    prior_strength = _estimate_prior_strength(sku_totals)
    vendor_names = catalog.select("sku", "vendor_name")
    skus = materialize(sku_totals.join(vendor_names, "sku", "full").fillna(0))
    total_credibility = (
        F.sum(expected / (expected + prior_strength)) + VENDOR_PRIOR_SKUS
    )
    weighted_factor_sum = (
        F.sum(refunds / (expected + prior_strength)) + VENDOR_PRIOR_SKUS
    )
    vendor_factor = (weighted_factor_sum / total_credibility).alias("vendor_factor")
    vendors = skus.groupBy("vendor_name").agg(vendor_factor)
    factor = (refunds + prior_strength * fill_null("vendor_factor", 1.0)) / (
        expected + prior_strength
    )
    with_vendor = lookup_join(skus, vendors, ["vendor_name"], "left", spread_by=["sku"])
    return materialize(with_vendor.select("sku", factor.alias("factor")))


def predict_refunds(
    spark: SparkSession,
    source: TableSource,
    *,
    cutoff: datetime = defaults.REFUND_CUTOFF,
    until: datetime = defaults.REFUND_SCORING_END,
    maturity_days: int = 21,
) -> DataFrame:
    """Return the refund probability and actual outcome of each sale from `cutoff` up to `until`.

    Training uses only events posted before the cutoff. Sales in the last `maturity_days` before it
    are excluded, as many of their refunds have not arrived yet; pass 0 to include them.
    """
    tables = open_tables(spark, source)
    ledger = tables.read(LEDGER)
    sales = ledger.filter(is_sale())
    refunded_lines = materialize(
        ledger.filter(is_refund())
        .groupBy(*ORDER_LINE_KEY)
        .agg(F.min("posted_dt").alias("refunded_at"))
    )
    mature_sales = sales.filter(
        col("posted_dt") < timestamp_literal(cutoff - timedelta(maturity_days))
    )
    sku_size_counts = materialize(
        _with_refund_label(
            mature_sales,
            refunded_lines.filter(col("refunded_at") < timestamp_literal(cutoff)),
        )
        .groupBy("sku", _size_class().alias("size"))
        .agg(F.count("*").alias("sales"), count_if("refunded").alias("refunds"))
    )
    rates = _refund_rates_by_size(sku_size_counts)
    factors = _estimate_sku_factors(sku_size_counts, rates, tables.read(CATALOG))

    scoring = _with_refund_label(
        sales.filter(in_period("posted_dt", cutoff, until)), refunded_lines
    )
    probability = least(rates[_size_class()] * fill_null("factor", 1.0), lit(1.0))
    return lookup_join(scoring, factors, ["sku"], "left", spread_by=["id"]).select(
        "id", "sku", "refunded", F.round(probability, 8).alias("refund_probability")
    )
