"""Join events to the effective-dated cost history.

A cost row's date bounds can be interpreted in two ways:

* `strict`: the event falls strictly between midnight on the start date and midnight on the end
  date. If one cost ends and the next starts a day later, the 24 hours in between match neither,
  and overlapping rows all match. The classic profit reports use this mode.
* `closed`: both dates are inclusive.
"""

from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    call_function,
    coalesce,
    col,
    collect_set,
    count_if,
    date_add,
    date_sub,
    explode,
    explode_outer,
    greatest,
    lead,
    length,
    lit,
    max_by,
    posexplode,
    struct,
    unix_date,
    when,
)

from tillbook.functions.columns import fill_null
from tillbook.functions.times import truncate_to_date, start_of_day
from tillbook.operators.periods import period_join
from tillbook.operators.unions import union_by_name

Bounds = Literal["strict", "closed"]


def covers_day(day: Column) -> Column:
    """Return whether `day` falls within a cost row's date range, inclusive of both bounds."""
    end = col("end_date")
    return (col("start_date") <= day) & (end.isNull() | (end >= day))


def covers_event(bounds: Bounds) -> Column:
    """Return whether a cost row is valid at an event's `posted_dt`."""
    posted = col("posted_dt")
    if bounds == "closed":
        return covers_day(truncate_to_date(posted))
    if bounds != "strict":
        raise ValueError(f"bounds must be 'strict' or 'closed', not {bounds!r}")
    still_valid = col("end_date").isNull() | (start_of_day("end_date") > posted)
    return (start_of_day("start_date") < posted) & still_valid


def join_costs(
    events: DataFrame, costs: DataFrame, how: str = "inner", bounds: Bounds = "strict"
) -> DataFrame:
    """Join each ledger event to every cost row of its SKU that was valid when it was posted.

    This is an equi-join on the SKU with the dates as a residual condition. For SKUs with many
    cost rows, an event is only compared with the rows near its date.
    """
    day = truncate_to_date("posted_dt")
    is_valid = covers_event(bounds)
    return period_join(
        events, costs, ["sku"], how, day=day, condition=is_valid, spread_by=["id"]
    )


def uncosted_events(
    events: DataFrame, costs: DataFrame, bounds: Bounds = "strict"
) -> DataFrame:
    """Return the ledger events with no matching cost row, including undated events."""
    return join_costs(events, costs, "left_anti", bounds)


def with_prior_coverage(costs: DataFrame) -> DataFrame:
    """Add whether any of the SKU's earlier rows is open-ended, and their latest end date.

    A SKU has at most one row per day, which bounds the size of its window partition.
    """
    preceding_window = (
        Window.partitionBy("sku")
        .orderBy("start_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return costs.withColumns(
        {
            "open_before": count_if(col("end_date").isNull()).over(preceding_window)
            > 0,
            "end_before": F.max("end_date").over(preceding_window),
        }
    )


def has_earlier_match() -> Column:
    """Return whether an event also matches an earlier cost row.

    Expects events joined with `strict` bounds to the output of `with_prior_coverage`.
    """
    return fill_null(
        col("open_before") | (start_of_day("end_before") > col("posted_dt")), False
    )


def get_recosted_periods(changes: DataFrame) -> DataFrame:
    """Return a date range per `sku` that covers every day affected by the cost row changes.

    `sign` is -1 for a deleted row and 1 for an inserted row. A boundary cancels out if its deleted
    and inserted rows have the same count and total cost. Closing a row therefore only affects the
    range from its new end date onwards, not from its start date.
    """
    start, end, sign, day = (
        col(name) for name in ("start_date", "end_date", "sign", "day")
    )
    return (
        changes.filter(covers_day(start))
        .select("sku", sign, "cost", posexplode(array(start, end)).alias("side", "day"))
        .groupBy("sku", "side", day)
        .agg(((F.sum(sign) != 0) | (F.sum(sign * col("cost")) != 0)).alias("differs"))
        .filter("differs")
        .groupBy("sku")
        .agg(
            F.min(day).alias("start_date"),
            when(bool_and(day.isNotNull()), F.max(day)).alias("end_date"),
        )
    )


def get_costs_as_of(costs: DataFrame, day: date) -> DataFrame:
    """Return the `cost` of each `sku` as of `day`, using the latest start date if rows overlap."""
    return (
        costs.filter(covers_day(lit(day)))
        .groupBy("sku")
        .agg(max_by("cost", "start_date").alias("cost"))
    )


def _day_number(day: Column) -> Column:
    """Return the days since the earliest date Spark can represent, which is never negative."""
    return unix_date(day).cast("bigint") + (1 << 31)


def _explode_cost_bounds(costs: DataFrame) -> DataFrame:
    """Explode each cost row into one row per boundary `day`, with its `level` and `offer`.

    `offer` holds the candidate cost and its start date. With dates divided into aligned blocks of
    1, 2, 4, ... days, `level` is log2 of the size of the smallest block containing the whole range.
    """
    start = col("start_date")
    end = coalesce("end_date", lit(date.max))
    differing_bits = _day_number(start).bitwiseXOR(_day_number(end))
    return costs.filter(start <= end).select(
        "sku",
        explode(array(start, end)).alias("day"),
        when(differing_bits > 0, length(F.bin(differing_bits)))
        .otherwise(0)
        .alias("level"),
        struct("start_date", "cost").alias("offer"),
    )


def with_cost_on_day(sku_days: DataFrame, costs: DataFrame) -> DataFrame:
    """Add the effective `cost` of each row's `sku` on its `day`, or null if there is none.

    Both bounds are inclusive, and the latest start date takes precedence if cost rows overlap.
    `sku_days` must have one row per SKU and day, which bounds the size of each window partition.

    This uses a sweep instead of a range join. Every cost row spans the midpoint of its block, so it
    covers a day in the first half if it has started, and a day in the second half if it has not
    ended. Sweeping the boundaries from each end of a block to its midpoint therefore visits exactly
    the rows that cover a day. Each day is swept once per distinct level among its SKU's cost rows.
    """
    level = col("level")
    candidate = col("offer")
    day = _day_number(col("day"))
    sku_levels = collect_set(level).over(Window.partitionBy("sku"))
    half_block = call_function("shiftright", day, greatest(level - 1, lit(0)))
    sweep_order = when(half_block % 2 == 0, day).otherwise(-day)
    sweep_window = Window.partitionBy("sku", level, half_block).orderBy(sweep_order)
    return (
        union_by_name([sku_days, _explode_cost_bounds(costs)])
        .withColumn(
            "levels", when(candidate.isNull(), sku_levels).otherwise(array(level))
        )
        .withColumn("level", explode_outer("levels"))
        .withColumn("best", F.max(candidate).over(sweep_window))
        .filter(candidate.isNull())
        .groupBy(*sku_days.columns)
        .agg(F.max("best")["cost"].alias("cost"))
    )


def resolve_cost_overlaps(costs: DataFrame) -> DataFrame:
    """Split the cost history into periods that do not overlap under `closed` bounds.

    A SKU's cost can only change on a row's start date or on the day after its end date.
    """
    change_days = array_compact(array("start_date", date_add("end_date", 1)))
    change_points = costs.select("sku", explode(change_days).alias("day")).distinct()
    next_change_day = lead("day").over(Window.partitionBy("sku").orderBy("day"))
    return (
        with_cost_on_day(change_points, costs)
        .withColumns(
            {"start_date": col("day"), "end_date": date_sub(next_change_day, 1)}
        )
        .filter(col("cost").isNotNull())
        .drop("day")
    )
