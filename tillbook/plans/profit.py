"""Profit and loss by month, by SKU and by vendor.

Amounts are summed without currency conversion, except in `monthly_pl_converted`. Days, months and
cost dates use the time zone given by the `zone` option, which defaults to UTC.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    expr,
    lit,
    when,
    year,
)

from tillbook import defaults
from tillbook.functions.columns import ColumnOrName, sum_columns, fill_null
from tillbook.functions.ledger import (
    BUYER_CHARGES,
    BUYER_TAXES,
    sum_amounts_except,
    cost_of_goods,
    net_units,
)
from tillbook.functions.money import cents, from_cents
from tillbook.functions.text import matches_label
from tillbook.functions.times import truncate_to_date, format_month, truncate_to_month
from tillbook.operators.costing import (
    Bounds,
    has_earlier_match,
    join_costs,
    with_prior_coverage,
    resolve_cost_overlaps,
)
from tillbook.operators.exchange import with_exchange_rates
from tillbook.operators.running import magnitude_band, with_running_aggregates
from tillbook.operators.unions import union_by_name
from tillbook.schemas import (
    CATALOG,
    EXCHANGE_RATES,
    EXPENSE_EVENTS,
    EXPENSES,
    LEDGER,
    SKU_COSTS,
)
from tillbook.sources.tables import TableSource, open_tables
from tillbook.storage.scratch import materialize
from tillbook.vocabulary import OVERHEAD_TYPES, UNKNOWN_PLACEHOLDER

MARGIN_COMPONENTS = ("product_sales", "selling_fees", "fba_fees", "cogs")
GROSS_PROFIT_COMPONENTS = ("product_sales", "fees", "cogs")


def order_count() -> Column:
    return count_distinct("source_order_id").alias("order_count")


def _sum_as_cents(
    names: Sequence[str], amounts: Sequence[ColumnOrName]
) -> list[Column]:
    return [
        F.sum(cents(amount)).alias(name)
        for name, amount in zip(names, amounts, strict=True)
    ]


def sum_margin_components() -> list[Column]:
    """Sum the `MARGIN_COMPONENTS` of costed events in cents, with fulfilment fees separated."""
    other_fees = sum_amounts_except("product_charges", "fba_fees")
    return _sum_as_cents(
        MARGIN_COMPONENTS, ["product_charges", other_fees, "fba_fees", cost_of_goods()]
    )


def _sum_gross_profit_components() -> list[Column]:
    """Sum the `GROSS_PROFIT_COMPONENTS` of costed events in cents, with all fees combined."""
    fees = sum_amounts_except("product_charges")
    return _sum_as_cents(
        GROSS_PROFIT_COMPONENTS, ["product_charges", fees, cost_of_goods()]
    )


def build_statement_columns(components: Sequence[str], total_name: str) -> list[Column]:
    """Convert columns from cents to currency amounts and append their total. Nulls count as 0."""
    total_cents = expr(" + ".join(f"coalesce({name}, 0)" for name in components))
    return [
        *(from_cents(name).alias(name) for name in components),
        from_cents(total_cents).alias(total_name),
    ]


def _group_by_month(df: DataFrame, time_col: str, *keys: str) -> GroupedData:
    return df.groupBy(truncate_to_month(time_col).alias("period"), *keys)


def _year_month_columns() -> list[Column]:
    return [
        date_format("period", "yyyy").alias("year"),
        date_format("period", "MM").alias("month"),
    ]


def _aggregate_monthly_expenses(
    expenses_df: DataFrame, is_overhead: Column, other_col: str
) -> DataFrame:
    """Sum monthly cents into `sga` and `other_col`. Rows with a null `is_overhead` go in neither."""
    amounts = [when(is_overhead, col("total")), when(~is_overhead, col("total"))]
    return _group_by_month(expenses_df, "expense_datetime").agg(
        *_sum_as_cents(["sga", other_col], amounts)
    )


def build_monthly_statement(
    gross_profit_df: DataFrame, expenses_df: DataFrame, *count_cols: str
) -> DataFrame:
    """Return monthly counts, `GROSS_PROFIT_COMPONENTS`, expenses that have a type and net income."""
    monthly_expenses_df = _aggregate_monthly_expenses(
        expenses_df, matches_label("type", *OVERHEAD_TYPES), "expenses"
    )
    components = ("product_sales", "selling_fees", "cogs", "expenses", "sga")
    return (
        gross_profit_df.withColumnRenamed("fees", "selling_fees")
        .join(monthly_expenses_df, "period", "left")
        .select(
            *_year_month_columns(),
            *count_cols,
            *build_statement_columns(components, "net_income"),
        )
        .orderBy("year", "month")
    )


def monthly_pl(
    spark: SparkSession,
    source: TableSource,
    *,
    bounds: Bounds = "strict",
    zone: str | None = None,
) -> DataFrame:
    """Return monthly sales, fees, cost of goods as of the sale, expenses and net income.

    Events without a cost are excluded along with their revenue, as are expenses without a type.
    `orders_without_cost` lists the former, and `month_end_close` includes both.
    """
    tables = open_tables(spark, source, zone)
    costed_df = join_costs(tables.read(LEDGER), tables.read(SKU_COSTS), bounds=bounds)
    gross_profit_df = _group_by_month(costed_df, "posted_dt").agg(
        order_count(),
        F.sum("quantity").alias("unit_count"),
        *_sum_gross_profit_components(),
    )
    return build_monthly_statement(
        gross_profit_df, tables.read(EXPENSES), "order_count", "unit_count"
    )


def _aggregate_daily_gross_profit(costed_df: DataFrame) -> DataFrame:
    """Return totals per day and currency, plus a null-day row per month with its `orders` count.

    Two grouping sets compute both in a single pass over the events.
    """
    daily_keys = ("period", "currency_code", "day")
    order_id_col = "source_order_id"
    is_daily_row = col("day").isNotNull()
    metric_cols = ("events", "units", *GROSS_PROFIT_COMPONENTS)
    return (
        costed_df.withColumns(
            {
                "period": truncate_to_month("posted_dt"),
                "day": truncate_to_date("posted_dt"),
            }
        )
        .groupingSets([daily_keys, ("period", order_id_col)], *daily_keys, order_id_col)
        .agg(
            count_if(~has_earlier_match()).alias("events"),
            F.sum("quantity").alias("units"),
            *_sum_gross_profit_components(),
        )
        .groupBy(*daily_keys)
        .agg(
            count(order_id_col).alias("orders"),
            *(F.sum(when(is_daily_row, col(name))).alias(name) for name in metric_cols),
        )
    )


def monthly_pl_converted(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return `monthly_pl` in USD, converting each sale and fee at that day's exchange rate.

    An event without a rate is included in the order and unit counts and in `unconverted_events`,
    but not in the amounts. Exact monthly sums are rounded only once. The ledger is pre-aggregated
    by day and currency, so the exchange rate join scales with the number of days, not events.
    """
    tables = open_tables(spark, source)
    costed_df = join_costs(
        tables.read(LEDGER), materialize(with_prior_coverage(tables.read(SKU_COSTS)))
    )
    daily_df = with_exchange_rates(
        _aggregate_daily_gross_profit(costed_df), tables.read(EXCHANGE_RATES)
    )
    rate = col("rate")

    def sum_in_usd(component: str) -> Column:
        return (
            F.round(F.sum(col(component) * rate)).cast("decimal(30,0)").alias(component)
        )

    gross_profit_df = daily_df.groupBy("period").agg(
        F.sum("orders").alias("order_count"),
        F.sum("units").alias("unit_count"),
        F.sum(when(rate.isNull(), col("events")).otherwise(0)).alias(
            "unconverted_events"
        ),
        sum_in_usd("product_sales"),
        sum_in_usd("fees"),
        F.sum(when(rate.isNotNull(), col("cogs"))).alias("cogs"),
    )
    count_cols = ("order_count", "unit_count", "unconverted_events")
    return build_monthly_statement(gross_profit_df, tables.read(EXPENSES), *count_cols)


def trade_by_currency(
    spark: SparkSession,
    source: TableSource,
    *,
    bounds: Bounds = "strict",
    zone: str | None = None,
) -> DataFrame:
    """Return monthly sales, fees and cost of goods by settlement currency.

    `monthly_pl` sums these across currencies without conversion. Sales and fees are in the
    settlement currency and can be converted. Costs remain in the seller's own currency.
    """
    tables = open_tables(spark, source, zone)
    costed_df = join_costs(tables.read(LEDGER), tables.read(SKU_COSTS), bounds=bounds)
    return (
        _group_by_month(costed_df, "posted_dt", "currency_code")
        .agg(F.sum(net_units()).alias("net_units"), *_sum_gross_profit_components())
        .select(
            format_month("period").alias("month"),
            "currency_code",
            "net_units",
            *build_statement_columns(("product_sales", "fees"), "proceeds"),
            from_cents("cogs").alias("cogs"),
        )
        .orderBy("month", "currency_code")
    )


def _aggregate_sku_monthly_pl(
    events_df: DataFrame, costs_df: DataFrame, bounds: Bounds
) -> DataFrame:
    statement_cols = build_statement_columns(MARGIN_COMPONENTS, "net_income")
    return (
        _group_by_month(
            join_costs(events_df, costs_df, bounds=bounds), "posted_dt", "sku"
        )
        .agg(
            order_count(),
            F.sum("quantity").alias("unit_count"),
            *sum_margin_components(),
        )
        .orderBy("period", sum_columns(MARGIN_COMPONENTS))
        .select(
            *_year_month_columns(), "sku", "order_count", "unit_count", *statement_cols
        )
    )


def sku_pl_monthly(
    spark: SparkSession,
    source: TableSource,
    *,
    bounds: Bounds = "strict",
    zone: str | None = None,
) -> DataFrame:
    """Return profit and loss per SKU and month, ordered by month and ascending net income."""
    tables = open_tables(spark, source, zone)
    return _aggregate_sku_monthly_pl(
        tables.read(LEDGER), tables.read(SKU_COSTS), bounds
    )


def sku_monthly_pl(
    spark: SparkSession,
    source: TableSource,
    *,
    sku: str = defaults.SKU,
    bounds: Bounds = "strict",
    zone: str | None = None,
) -> DataFrame:
    """Return monthly profit and loss for a single SKU."""
    tables = open_tables(spark, source, zone)
    events_df, costs_df = (
        tables.read(table).filter(col("sku") == sku) for table in (LEDGER, SKU_COSTS)
    )
    return _aggregate_sku_monthly_pl(events_df, costs_df, bounds)


def month_end_close(
    spark: SparkSession, source: TableSource, *, zone: str | None = None
) -> DataFrame:
    """Return the full monthly income statement, counting every event and expense exactly once.

    Unlike `monthly_pl`, this includes uncosted sales, marketplace expenses and expenses without a
    type, and treats cost date ranges as inclusive. Undated events are grouped under a null month.
    """
    tables = open_tables(spark, source, zone)
    costs_df = materialize(resolve_cost_overlaps(tables.read(SKU_COSTS)))
    gross_profit_df = _group_by_month(
        join_costs(tables.read(LEDGER), costs_df, "left", "closed"), "posted_dt"
    ).agg(
        count_if(col("cost").isNull()).alias("uncosted_events"),
        *_sum_gross_profit_components(),
    )
    marketplace_expenses_df = _group_by_month(
        tables.read(EXPENSE_EVENTS), "expense_dt"
    ).agg(F.sum(cents("total")).alias("marketplace_expenses"))
    is_overhead = fill_null(matches_label("type", *OVERHEAD_TYPES), False)
    seller_expenses_df = _aggregate_monthly_expenses(
        tables.read(EXPENSES), is_overhead, "other_expenses"
    )
    components = (
        *GROSS_PROFIT_COMPONENTS,
        "marketplace_expenses",
        "sga",
        "other_expenses",
    )
    return (
        union_by_name([gross_profit_df, marketplace_expenses_df, seller_expenses_df])
        .groupBy("period")
        .agg(*(F.sum(name).alias(name) for name in ("uncosted_events", *components)))
        .select(
            format_month("period").alias("month"),
            fill_null("uncosted_events", 0).alias("uncosted_events"),
            *build_statement_columns(components, "net_income"),
        )
        .orderBy("month")
    )


def local_daily_journal(
    spark: SparkSession, source: TableSource, *, zone: str = defaults.SITE_ZONE
) -> DataFrame:
    """Return daily sales, sales tax, fees, cost of goods and expenses in the seller's time zone.

    Every dated event and expense is counted once. Cost date ranges are inclusive at both ends, and
    `month_to_date` is the running total of net income within the local month.
    """
    tables = open_tables(spark, source, zone)

    def aggregate_daily(
        df: DataFrame, time_col: str, *count_exprs: Column, **amounts: ColumnOrName
    ) -> DataFrame:
        grouped = df.filter(col(time_col).isNotNull()).groupBy(
            truncate_to_date(time_col).alias("day")
        )
        return grouped.agg(
            *count_exprs, *_sum_as_cents(list(amounts), list(amounts.values()))
        )

    costs_df = materialize(resolve_cost_overlaps(tables.read(SKU_COSTS)))
    tax_cols = (*BUYER_TAXES, "marketplace_facilitator_tax")
    gross_profit_df = aggregate_daily(
        join_costs(tables.read(LEDGER), costs_df, "left", "closed"),
        "posted_dt",
        count_if(col("cost").isNull()).alias("uncosted_events"),
        sales=sum_columns(BUYER_CHARGES),
        sales_tax=sum_columns(tax_cols),
        fees=sum_amounts_except(*BUYER_CHARGES, *tax_cols),
        cogs=cost_of_goods(),
    )
    marketplace_expenses_df = aggregate_daily(
        tables.read(EXPENSE_EVENTS), "expense_dt", marketplace_expenses="total"
    )
    seller_expenses_df = aggregate_daily(
        tables.read(EXPENSES), "expense_datetime", own_expenses="total"
    )
    components = (
        "sales",
        "sales_tax",
        "fees",
        "cogs",
        "marketplace_expenses",
        "own_expenses",
    )
    month_to_date_window = Window.partitionBy(truncate_to_month("day")).orderBy("day")
    return (
        union_by_name([gross_profit_df, marketplace_expenses_df, seller_expenses_df])
        .groupBy("day")
        .agg(
            *(
                fill_null(F.sum(name), 0).alias(name)
                for name in ("uncosted_events", *components)
            )
        )
        .select(
            "day", "uncosted_events", *build_statement_columns(components, "net_income")
        )
        .withColumn("month_to_date", F.sum("net_income").over(month_to_date_window))
        .orderBy("day")
    )


def vendor_profitability(
    spark: SparkSession,
    source: TableSource,
    *,
    bounds: Bounds = "strict",
    zone: str | None = None,
) -> DataFrame:
    """Rank vendors within each year by the contribution margin of their SKUs."""
    tables = open_tables(spark, source, zone)
    vendors_df = tables.read(CATALOG).select("sku", "vendor_name")
    costs_df = (
        tables.read(SKU_COSTS)
        .join(vendors_df, "sku", "left")
        .fillna(UNKNOWN_PLACEHOLDER, "vendor_name")
    )
    costed_df = join_costs(tables.read(LEDGER), materialize(costs_df), bounds=bounds)
    costed_df = costed_df.withColumn("year", year("posted_dt"))

    # Two distinct counts in one aggregation would expand its input rows 3x, so compute each in a
    # separate pass over only the columns it needs.
    group_keys = ["year", "vendor_name"]
    order_counts_df = costed_df.groupBy(group_keys).agg(order_count())
    gross_profit_df = (
        costed_df.groupBy(*group_keys, "sku")
        .agg(*_sum_gross_profit_components())
        .groupBy(group_keys)
        .agg(
            count("*").alias("sku_count"),
            *(F.sum(name).alias(name) for name in GROSS_PROFIT_COMPONENTS),
        )
    )
    statement_cols = build_statement_columns(GROSS_PROFIT_COMPONENTS, "contrib_margin")
    margins_df = materialize(
        gross_profit_df.join(order_counts_df, group_keys).select(
            *group_keys, "sku_count", "order_count", *statement_cols
        )
    )

    margin_bucket = magnitude_band("contrib_margin")
    running_counts_df = with_running_aggregates(
        margins_df,
        ["year"],
        margin_bucket,
        ["contrib_margin"],
        no_better=(F.sum, lit(1)),
    )
    rank = col("no_better_overall") - col("no_better") + 1
    return running_counts_df.select(
        *margins_df.columns, rank.cast("int").alias("margin_rank")
    )
