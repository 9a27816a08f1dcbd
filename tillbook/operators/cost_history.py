"""Apply a sequence of cost changes to the effective-dated cost history in one pass.

A change with start date D deletes the SKU's rows that start on or after D, closes the others
before D, and inserts an open-ended row. After many changes, a row is therefore retained only if it
starts before every subsequent change, and it ends before the earliest of them. This is computed
as a running minimum rather than by looping over files.

A SKU without an open-ended row is treated as new. Its first change is backdated to
`FIRST_COST_START`; if a row with that start date already exists, all its changes are rejected.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    date_sub,
    desc_nulls_last,
    inline,
    least,
    lit,
    struct,
    when,
)

from tillbook.functions.columns import first_match
from tillbook.operators.merge import Stamp
from tillbook.operators.unions import union_by_name
from tillbook.schemas import LOAD_ORDER

FIRST_COST_START = date(1970, 1, 1)


def get_history_states(catalog: DataFrame, history: DataFrame) -> DataFrame:
    """Return each catalog SKU's history `state`: `open`, `blocked` for an initial cost or `new`."""
    history_flags = history.select(
        "sku",
        col("end_date").isNull().alias("open"),
        (col("start_date") == lit(FIRST_COST_START)).alias("blocked"),
    )
    state = first_match(
        {name: bool_or(name) for name in ("open", "blocked")}, otherwise="new"
    )
    return (
        union_by_name([catalog.select("sku", lit(True).alias("known")), history_flags])
        .groupBy("sku")
        .agg(when(bool_or("known"), state).alias("state"))
        .dropna()
    )


def _get_last_change_per_day(changes: DataFrame) -> DataFrame:
    """Keep the latest change per SKU and start date, plus the initial cost of each new SKU.

    A later change overwrites an earlier one with the same date, so deduplicating first limits each
    SKU's window partition to about one row per day. `cuts_at` is the date from which a change
    supersedes earlier rows; it is null for an initial cost, which supersedes none.
    """
    change = struct(*LOAD_ORDER, "cost")
    daily_changes = changes.groupBy("sku", "state", "start_date").agg(
        F.min(change).alias("first"), F.max(change).alias("last")
    )
    initial_change = when(
        col("state") == "new", F.min("first").over(Window.partitionBy("sku"))
    )

    def build_entry(change_column: str, start: Column, cuts_at: Column) -> Column:
        fields = {"change": col(change_column), "start_date": start, "cuts_at": cuts_at}
        return struct(*(value.alias(name) for name, value in fields.items()))

    initial_cost = build_entry(
        "first", start=lit(FIRST_COST_START), cuts_at=lit(None).cast("date")
    )
    dated_cost = build_entry("last", start=col("start_date"), cuts_at=col("start_date"))
    entries = array(
        when(col("first") == col("opening"), initial_cost),
        when(~col("last").eqNullSafe(col("opening")), dated_cost),
    )
    return daily_changes.withColumn("opening", initial_change).select(
        "sku", inline(array_compact(entries))
    )


def apply_cost_changes(
    history: DataFrame, changes: DataFrame, stamp: Stamp
) -> DataFrame:
    """Return the full updated cost history of every SKU that has a change.

    `changes` must have `sku`, `cost`, `start_date`, the load order columns and a `state` other than
    `blocked`. Audit columns are set on inserted rows and on rows whose end date moves earlier.
    """
    new_rows = _get_last_change_per_day(changes).withColumns(
        {"cost": col("change.cost"), **stamp.on_insert()}
    )
    existing_rows = history.join(changes.select("sku").distinct(), "sku", "left_semi")
    later_changes_window = (
        Window.partitionBy("sku")
        .orderBy(desc_nulls_last("change"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    superseded_from = col("cut")
    new_end_date = least("end_date", date_sub(superseded_from, 1))
    is_shortened = ~new_end_date.eqNullSafe(col("end_date"))
    audit_columns = {
        name: when(is_shortened, stamp.on_insert()[name]).otherwise(col(name))
        for name in ("latest_user", "latest_update")
    }
    return (
        union_by_name([existing_rows, new_rows])
        .withColumn("cut", F.min("cuts_at").over(later_changes_window))
        .filter(superseded_from.isNull() | (col("start_date") < superseded_from))
        .withColumns({"end_date": new_end_date, **audit_columns})
        .select(*history.columns)
    )
