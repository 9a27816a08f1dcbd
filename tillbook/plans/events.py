"""Ledger exception reports: clawbacks, adjustments and fee outliers."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from tillbook.functions.ledger import is_sale
from tillbook.functions.money import money
from tillbook.functions.text import matches_label, contains_ignore_case
from tillbook.operators.joins import lookup_join
from tillbook.operators.running import compute_exact_medians
from tillbook.schemas import LEDGER, MONEY
from tillbook.sources.tables import TableSource, open_tables
from tillbook.storage.scratch import materialize
from tillbook.vocabulary import CLAWBACK, REFUND, SALE_EVENT_TYPE

EVENT_LIST_COLUMNS = (
    "id",
    "event_type",
    "posted_dt",
    "source_order_id",
    "marketplace",
    "sku",
    "quantity",
    "other_fees",
    "total",
    "currency_code",
)

MIN_SALES_FOR_BASELINE_FEE = 10
OUTLIER_FACTOR = Decimal("1.5")


def clawbacks(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return the events in which the marketplace reversed a reimbursement."""
    ledger = open_tables(spark, source).read(LEDGER)
    return ledger.filter(contains_ignore_case("event_type", CLAWBACK)).select(
        *EVENT_LIST_COLUMNS
    )


def other_events(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return the events that are neither sales nor refunds: losses, damage and reimbursements."""
    ledger = open_tables(spark, source).read(LEDGER)
    return ledger.filter(~matches_label("event_type", SALE_EVENT_TYPE, REFUND)).select(
        *EVENT_LIST_COLUMNS
    )


def fba_fee_outliers(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return sales whose per-unit fulfilment fee exceeds 1.5x the SKU median, with the excess."""
    fee = -col("fba_fees")
    sales = (
        open_tables(spark, source)
        .read(LEDGER)
        .filter(is_sale() & (col("quantity") > 0))
        .withColumn("unit_fee", F.round(try_divide(fee, "quantity"), 2).cast(MONEY))
    )
    baseline_fees = materialize(
        compute_exact_medians(sales, ["sku"], "unit_fee")
        .filter(
            (col("value_count") >= MIN_SALES_FOR_BASELINE_FEE)
            & (col("lower_median") > 0)
        )
        .select("sku", col("lower_median").alias("usual_fee"))
    )
    is_outlier = col("unit_fee") > col("usual_fee") * OUTLIER_FACTOR
    excess = money(fee - col("usual_fee") * col("quantity"))
    return lookup_join(
        sales, baseline_fees, ["sku"], spread_by=["id"], condition=is_outlier
    ).select("id", "sku", "unit_fee", "usual_fee", excess.alias("excess"))
