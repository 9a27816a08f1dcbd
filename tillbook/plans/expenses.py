"""Reports on manually entered expenses and for tax filing.

Month and year boundaries use the time zone in the `zone` option, which defaults to UTC.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillbook import defaults
from tillbook.functions.columns import sum_columns
from tillbook.functions.ledger import BUYER_TAXES
from tillbook.functions.money import money_sum
from tillbook.functions.text import folded, matches_label
from tillbook.functions.times import in_month, in_year
from tillbook.operators.unions import union_by_name
from tillbook.schemas import EXPENSE_EVENTS, EXPENSES, LEDGER
from tillbook.sources.tables import TableSource, open_tables
from tillbook.vocabulary import OVERHEAD_TYPES, SALARY


def monthly_expenses(
    spark: SparkSession,
    source: TableSource,
    *,
    year: int = defaults.TAX_YEAR,
    month: int = defaults.EXPENSE_MONTH,
    zone: str | None = None,
) -> DataFrame:
    """Sum one month's manually entered expenses by lowercased type and description."""
    return (
        open_tables(spark, source, zone)
        .read(EXPENSES)
        .filter(in_month("expense_datetime", year, month))
        .groupBy(
            folded("type").alias("type"), folded("description").alias("description")
        )
        .agg(money_sum("total").alias("total"))
        .select(lit(year).alias("year"), lit(month).alias("month"), "*")
        .orderBy("type", "description")
    )


def salary_list(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return all salary payments, ordered by date."""
    salaries = (
        open_tables(spark, source).read(EXPENSES).filter(matches_label("type", SALARY))
    )
    return salaries.select("id", "expense_datetime", "description", "total").orderBy(
        "expense_datetime", "id"
    )


def _sum_by_month_and_type(
    expenses: DataFrame, timestamp_col: str, year: int
) -> DataFrame:
    return (
        expenses.filter(in_year(timestamp_col, year))
        .groupBy(
            F.month(timestamp_col).alias("month"), folded("type").alias("expense_type")
        )
        .agg(money_sum("total").alias("amount"))
    )


def sga_by_month(
    spark: SparkSession,
    source: TableSource,
    *,
    year: int = defaults.TAX_YEAR,
    zone: str | None = None,
) -> DataFrame:
    """Sum salaries and rent for each month of the tax year."""
    expenses = open_tables(spark, source, zone).read(EXPENSES)
    overhead = expenses.filter(matches_label("type", *OVERHEAD_TYPES))
    return _sum_by_month_and_type(overhead, "expense_datetime", year).orderBy(
        "month", "expense_type"
    )


def tax_expenses(
    spark: SparkSession,
    source: TableSource,
    *,
    year: int = defaults.TAX_YEAR,
    zone: str | None = None,
) -> DataFrame:
    """Sum the tax year's manually entered and marketplace expenses by month and type.

    Groups that sum to zero within either table are dropped before the totals are combined. A group
    that nets to zero only across the two tables is kept, with an amount of 0.
    """
    tables = open_tables(spark, source, zone)
    manual_totals = _sum_by_month_and_type(
        tables.read(EXPENSES), "expense_datetime", year
    )
    marketplace_totals = _sum_by_month_and_type(
        tables.read(EXPENSE_EVENTS), "expense_dt", year
    )
    return (
        union_by_name([manual_totals, marketplace_totals])
        .filter(col("amount") != 0)
        .groupBy("month", "expense_type")
        .agg(money_sum("amount").alias("amount"))
        .orderBy("month", "amount")
    )


def sales_tax_summary(
    spark: SparkSession,
    source: TableSource,
    *,
    year: int = defaults.TAX_YEAR,
    zone: str | None = None,
) -> DataFrame:
    """Summarize sales tax collected from buyers, withheld by the marketplace, and remaining."""
    return (
        open_tables(spark, source, zone)
        .read_period(LEDGER, datetime(year, 1, 1), datetime(year + 1, 1, 1))
        .groupBy(F.month("posted_dt").alias("month"), "marketplace", "currency_code")
        .agg(
            money_sum(sum_columns(BUYER_TAXES)).alias("tax_collected"),
            money_sum("marketplace_facilitator_tax").alias("tax_withheld"),
        )
        .withColumn("tax_remaining", col("tax_collected") + col("tax_withheld"))
    )
