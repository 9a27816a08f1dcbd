"""Set-based upserts: change detection, audit columns and surrogate ids."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from tillbook import defaults
from tillbook.functions.columns import first_match
from tillbook.functions.times import timestamp_literal

# New ids are interleaved across this many hash buckets, each numbered independently.
ID_HASH_BUCKETS = 1 << 14


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None, microsecond=0)


@dataclass(frozen=True)
class Stamp:
    """The user and timestamp recorded for a change."""

    user: str = defaults.USER
    time: datetime = field(default_factory=utc_now)

    def on_insert(self) -> dict[str, Column]:
        """Return the four audit columns for a new row."""
        user = lit(self.user)
        time = timestamp_literal(self.time)
        return {
            "creation_user": user,
            "creation_date": time,
            "latest_user": user,
            "latest_update": time,
        }

    def on_merge(self) -> dict[str, Column]:
        """Return the audit columns for an upsert, keeping any `stored` row's creation values."""
        audit_cols = self.on_insert()
        stored = col("stored")
        for name in ("creation_user", "creation_date"):
            audit_cols[name] = when(stored.isNull(), audit_cols[name]).otherwise(
                stored[name]
            )
        return audit_cols

    def on_change(self, is_changed: Column) -> dict[str, Column]:
        """Like `on_merge`, but keep the stored audit columns unless `is_changed` is true."""
        return {
            name: when(is_changed, new_value).otherwise(col("stored")[name])
            for name, new_value in self.on_merge().items()
        }


def with_stored_row(
    df: DataFrame, stored: DataFrame, key: Sequence[str], output_col: str = "stored"
) -> DataFrame:
    """Add the stored row with the same key as a struct column, or null if there is no match."""
    values = struct(*(column for column in stored.columns if column not in key))
    return df.join(stored.select(*key, values.alias(output_col)), list(key), "left")


def merge_action(compare_cols: Sequence[str]) -> Column:
    """Classify a row as `inserted`, `updated` or `unchanged` against its `stored` struct."""
    is_unchanged = expr(
        " AND ".join(f"{name} <=> stored.{name}" for name in compare_cols)
    )
    return first_match(
        {"inserted": col("stored").isNull(), "updated": ~is_unchanged}, "unchanged"
    )


def get_changed_rows(
    incoming: DataFrame,
    stored: DataFrame,
    key: Sequence[str],
    compare_cols: Sequence[str],
    stamp: Stamp,
) -> DataFrame:
    """Return the incoming rows that are new or differ in `compare_cols`, with audit columns.

    Both inputs must have one row per key. Unchanged rows are dropped, so they are not rewritten
    and their audit columns are not updated.
    """
    existing = stored.select(*key, *compare_cols, "creation_user", "creation_date")
    return (
        with_stored_row(incoming, existing, key)
        .filter(merge_action(compare_cols) != "unchanged")
        .withColumns(stamp.on_merge())
        .drop("stored")
    )


def classify_row_changes(
    before: DataFrame, after: DataFrame, key: Sequence[str], compare_cols: Sequence[str]
) -> DataFrame:
    """Return every row of a table after a load, labeled with its merge `action`."""
    columns = [*key, *compare_cols]
    return with_stored_row(after.select(*columns), before.select(*columns), key).select(
        *columns, merge_action(compare_cols).alias("action")
    )


def with_surrogate_ids(
    df: DataFrame, natural_key: Sequence[str], last_id: int
) -> DataFrame:
    """Add a unique `id` greater than `last_id`.

    Ids depend only on the rows' natural keys, so they are deterministic across task retries and
    reruns, and no global count or sort is needed.
    """
    bucket = pmod(xxhash64(*natural_key), lit(ID_HASH_BUCKETS))
    row_num = (
        row_number()
        .over(Window.partitionBy(bucket).orderBy(*natural_key))
        .cast("bigint")
    )
    return df.withColumn("id", (row_num - 1) * ID_HASH_BUCKETS + bucket + (last_id + 1))
