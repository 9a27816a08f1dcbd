"""Per-event cost reports and data quality checks on the cost history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    lead,
    lit,
    when,
)

from tillbook.functions.columns import first_match
from tillbook.functions.ledger import cost_of_goods
from tillbook.functions.money import money, money_sum
from tillbook.functions.times import truncate_to_date, format_month, truncate_to_month
from tillbook.loaders.costs import (
    validate_cost_lines,
    cost_changes,
    rebuild_cost_histories,
)
from tillbook.loaders.uploads import get_pending_lines
from tillbook.operators.costing import (
    Bounds,
    join_costs,
    uncosted_events,
    with_cost_on_day,
    with_prior_coverage,
)
from tillbook.operators.merge import Stamp
from tillbook.operators.unions import union_by_name
from tillbook.schemas import (
    CATALOG,
    COST_CHANGES,
    LEDGER,
    OPENING_COSTS,
    SKU_COSTS,
    STOCK,
    UPLOAD_LINES,
)
from tillbook.sources.tables import TableSource, open_tables
from tillbook.storage.scratch import materialize


def cost_at_order(
    spark: SparkSession, source: TableSource, *, bounds: Bounds = "strict"
) -> DataFrame:
    """Join each ledger event to every unit cost that was valid when it was posted."""
    tables = open_tables(spark, source)
    return join_costs(
        tables.read(LEDGER), tables.read(SKU_COSTS), bounds=bounds
    ).select(
        "id",
        "start_date",
        "sku",
        "posted_dt",
        "quantity",
        "cost",
        money(cost_of_goods()).alias("cogs"),
    )


def orders_without_cost(
    spark: SparkSession, source: TableSource, *, bounds: Bounds = "strict"
) -> DataFrame:
    """Return the ledger events that the profit reports drop because they have no valid cost."""
    tables = open_tables(spark, source)
    uncosted = uncosted_events(tables.read(LEDGER), tables.read(SKU_COSTS), bounds)
    return uncosted.select("id", "source_order_id", "sku", "posted_dt")


def skus_without_cost(
    spark: SparkSession, source: TableSource, *, bounds: Bounds = "strict"
) -> DataFrame:
    """Return the SKUs that have at least one event without a valid cost."""
    return (
        orders_without_cost(spark, source, bounds=bounds)
        .select("sku")
        .distinct()
        .orderBy("sku")
    )


def inventory_without_cost(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return the stocked SKUs that have no rows in the cost history."""
    tables = open_tables(spark, source)
    stocked = (
        tables.read(STOCK)
        .filter(col("quantity_total") > 0)
        .select("sku", "quantity_total")
    )
    return stocked.join(tables.read(SKU_COSTS), "sku", "left_anti").orderBy("sku")


def missing_cost_causes(spark: SparkSession, source: TableSource) -> DataFrame:
    """Summarize uncosted events by month and cause, with the revenue the profit reports omit.

    `boundary` events fall on a cost row's start or end date and are excluded by strict bounds.
    """
    tables = open_tables(spark, source)
    costs = tables.read(SKU_COSTS)
    sku_days = (
        uncosted_events(tables.read(LEDGER), costs)
        .groupBy("sku", truncate_to_date("posted_dt").alias("day"))
        .agg(count("*").alias("events"), F.sum("product_charges").alias("sales"))
    )
    first_start_dates = costs.groupBy("sku").agg(
        F.min("start_date").alias("first_start")
    )
    cause = first_match(
        {
            "undated": col("day").isNull(),
            "no_history": col("first_start").isNull(),
            "boundary": col("cost").isNotNull(),
            "before_first": col("day") < col("first_start"),
        },
        otherwise="uncovered",
    )
    return (
        with_cost_on_day(sku_days, costs)
        .join(first_start_dates, "sku", "left")
        .groupBy(truncate_to_month("day").alias("month"), cause.alias("cause"))
        .agg(
            F.sum("events").alias("event_count"),
            count_distinct("sku").alias("sku_count"),
            money_sum("sales").alias("product_sales"),
        )
        .withColumn("month", format_month("month"))
    )


def audit_cost_history(spark: SparkSession, source: TableSource) -> DataFrame:
    """Find overlaps, gaps, inverted date ranges and SKUs with no open-ended cost row.

    Overlaps double-count sales in the profit reports, and gaps cause sales to be dropped.
    """
    next_start = lead("start_date").over(
        Window.partitionBy("sku").orderBy("start_date")
    )
    history = with_prior_coverage(open_tables(spark, source).read(SKU_COSTS))
    history = history.withColumn("is_last", next_start.isNull())
    is_open = col("end_date").isNull()
    has_prior_open = col("open_before")
    gap_days = datediff("start_date", "end_before") - 1
    checks = {
        "overlap": has_prior_open | (gap_days < 0),
        "gap": ~has_prior_open & (gap_days > 0),
        "inverted": col("end_date") < col("start_date"),
        "no_open_row": col("is_last") & ~has_prior_open & ~is_open,
    }
    problems = array_compact(
        array(*(when(check, name) for name, check in checks.items()))
    )
    return history.withColumn("problem", explode(problems)).select(
        "sku",
        "start_date",
        "problem",
        when(col("problem") == "gap", gap_days).alias("gap_days"),
    )


def restate_cogs(
    spark: SparkSession, source: TableSource, *, bounds: Bounds = "strict"
) -> DataFrame:
    """Compute how pending cost uploads would change COGS for months already reported.

    Lines that have already been applied are excluded. The old and new cost histories, restricted
    to the changed SKUs, are unioned so that the ledger is joined only once.
    """
    tables = open_tables(spark, source)
    history = tables.read(SKU_COSTS)
    pending = get_pending_lines(tables, tables.read(UPLOAD_LINES))
    changes = materialize(
        cost_changes(validate_cost_lines(pending, tables.read(CATALOG), history))
    )
    opening_costs = history.limit(0)
    applied_changes = changes.limit(0)
    if tables.has(COST_CHANGES):
        opening_costs = tables.read(OPENING_COSTS)
        applied_changes = tables.read(COST_CHANGES)
    histories = {
        "before": history.join(changes.select("sku").distinct(), "sku", "left_semi"),
        "after": rebuild_cost_histories(
            changes, history, opening_costs, applied_changes, Stamp()
        ),
    }
    costs = materialize(
        union_by_name(
            histories[side].withColumn("side", lit(side)) for side in histories
        )
    )
    return (
        join_costs(tables.read(LEDGER), costs, bounds=bounds)
        .groupBy(truncate_to_month("posted_dt").alias("month"), "sku")
        .agg(
            *(
                count_if(col("side") == side).alias(f"costed_{side}")
                for side in histories
            ),
            *(
                money_sum(when(col("side") == side, cost_of_goods())).alias(
                    f"cogs_{side}"
                )
                for side in histories
            ),
        )
        .withColumns(
            {
                "month": format_month("month"),
                "cogs_change": col("cogs_after") - col("cogs_before"),
            }
        )
        .filter(
            (col("costed_before") != col("costed_after")) | (col("cogs_change") != 0)
        )
    )
