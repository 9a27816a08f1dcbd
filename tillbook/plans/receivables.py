"""Marketplace receivables and reimbursement clawbacks."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    explode,
    expr,
    inline,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from tillbook.functions.columns import fill_null
from tillbook.functions.ledger import is_refund, is_sale
from tillbook.functions.money import cents, from_cents
from tillbook.functions.text import contains_ignore_case
from tillbook.functions.times import format_month, truncate_to_month
from tillbook.operators.fifo import allocate_fifo
from tillbook.operators.unions import union_by_name
from tillbook.schemas import EXPENSE_EVENTS, GROUPS, LEDGER
from tillbook.sources.tables import TableSource, Tables, open_tables
from tillbook.storage.scratch import materialize
from tillbook.vocabulary import CLAWBACK, SUCCESSFUL_TRANSFER_STATUS

RECEIVABLE_FLOW_COLUMNS = ("accrued", "paid_out", "unexplained")


def _aggregate_monthly_flows(tables: Tables) -> DataFrame:
    """Sum the `RECEIVABLE_FLOW_COLUMNS` in cents for each currency and `month` with activity.

    Events are pre-aggregated by group and month before the join to groups, to avoid key skew.
    """
    groups_df = tables.read(GROUPS).withColumnRenamed("id", "feg_id")
    entry_dfs = [
        tables.read(table).select(
            "feg_id", truncate_to_month(time_col).alias("month"), "total"
        )
        for table, time_col in ((LEDGER, "posted_dt"), (EXPENSE_EVENTS, "expense_dt"))
    ]
    entry_dfs.append(
        groups_df.selectExpr("feg_id", "beginning_balance AS total", "total AS stated")
    )
    sum_exprs = (
        fill_null(F.sum(cents(name)), 0).alias(name) for name in ("total", "stated")
    )
    accruals_df = union_by_name(entry_dfs).groupBy("feg_id", "month").agg(*sum_exprs)

    def build_flow_struct(month: Column, *amounts: Column) -> Column:
        flow_cols = (
            amount.alias(name)
            for amount, name in zip(amounts, RECEIVABLE_FLOW_COLUMNS, strict=True)
        )
        return struct(month.alias("month"), *flow_cols)

    accrued = col("total")
    stated_total = col("stated")
    zero = lit(0)
    payout_month = when(
        col("transfer_status") == SUCCESSFUL_TRANSFER_STATUS,
        truncate_to_month("fund_transfer_dt"),
    )
    accrual_flow = build_flow_struct(
        coalesce("month", truncate_to_month("event_start_dt")), accrued, zero, zero
    )
    payout_flow = build_flow_struct(
        payout_month, zero, stated_total, stated_total - accrued
    )
    return (
        accruals_df.join(groups_df.drop("total"), "feg_id")
        .select("currency_code", inline(array(accrual_flow, payout_flow)))
        .dropna(subset="month")
        .groupBy("currency_code", "month")
        .agg(*(F.sum(name).alias(name) for name in RECEIVABLE_FLOW_COLUMNS))
    )


def marketplace_receivables(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return the month-end balance owed by the marketplace, per currency and without conversion.

    A settlement group's opening balance, events and expenses are `accrued` at their timestamps, or
    at the group's start if undated. When its transfer succeeds, its stated total is `paid_out`,
    and the stated total minus its total accruals is `unexplained`. A currency's final `receivable`
    therefore equals the accruals of its unpaid groups. Gaps between active months are filled with
    a row per month. Events without a group are excluded.
    """
    currency_window = Window.partitionBy("currency_code").orderBy("month")
    month = col("month")
    running_balance = F.sum(expr("accrued + unexplained - paid_out")).over(
        currency_window
    )
    fill_end_month = coalesce(add_months(lead(month).over(currency_window), -1), month)
    return (
        _aggregate_monthly_flows(open_tables(spark, source))
        .withColumns({"receivable": running_balance, "through": fill_end_month})
        .withColumn(
            "shown", explode(sequence(month, "through", expr("INTERVAL 1 MONTH")))
        )
        .select(
            "currency_code",
            format_month("shown").alias("month"),
            *(
                from_cents(when(month == col("shown"), col(name))).alias(name)
                for name in RECEIVABLE_FLOW_COLUMNS
            ),
            from_cents("receivable").alias("receivable"),
        )
    )


def match_clawbacks_to_reimbursements(
    spark: SparkSession, source: TableSource
) -> DataFrame:
    """Match each clawback to the reimbursements it reverses, and report any unmatched units.

    A reimbursement is an adjustment that pays for units. Per SKU and currency, each clawback's
    `units` are allocated FIFO to earlier reimbursements with units remaining. Unmatched units get
    a row with a null `reimbursement_id`. `clawed_back` and `reimbursed` are the two events' totals
    prorated to those units, unrounded. Undated events and events without units are excluded.
    """
    is_clawback = contains_ignore_case("event_type", CLAWBACK)
    partition_keys = ("sku", "currency_code")
    sort_keys = ("posted_dt", "id")
    adjustments_df = materialize(
        open_tables(spark, source)
        .read(LEDGER)
        .filter(col("posted_dt").isNotNull() & (col("quantity") > 0))
        .filter(~is_sale() & ~is_refund() & (is_clawback | (col("total") > 0)))
        .withColumns(
            {"units": col("quantity").cast("bigint"), "is_demand": is_clawback}
        )
        .select(*partition_keys, *sort_keys, "total", "units", "is_demand")
    )

    def prorate_total(side: str, sign: int) -> Column:
        weighted_total = (col(f"{side}.total") * (col("units") * sign)).cast("double")
        return fill_null(weighted_total / col(f"{side}.units"), 0.0)

    return allocate_fifo(adjustments_df, partition_keys, sort_keys).select(
        col("demand.id").alias("clawback_id"),
        col("supply.id").alias("reimbursement_id"),
        *partition_keys,
        "units",
        prorate_total("demand", -1).alias("clawed_back"),
        prorate_total("supply", 1).alias("reimbursed"),
    )
