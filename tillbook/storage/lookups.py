"""Prune reads of large stored tables to the keys and dates that a small batch needs."""

from collections.abc import Callable, Collection
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tillbook.functions.columns import any_of
from tillbook.operators.joins import fits_broadcast, join_on
from tillbook.schemas import ROW_HOUR

# Maximum number of keys to push down in an IN filter. More keys would prune few buckets anyway.
MAX_PUSHDOWN_KEYS = 2000

# Maximum number of ranges in a date filter. Beyond this, ranges are merged across the shortest gaps.
MAX_DAY_RANGES = 32
HOURS_PER_DAY = 24


def prune_by_keys(
    df: DataFrame,
    keys_df: DataFrame,
    bucket_column: str | None,
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Filter `df` to the rows matching `keys_df` if the table is large and the key set is small.

    An outer join can't broadcast its preserved side, so without pruning even a tiny batch would
    shuffle every lookup table. When there are few enough keys for an IN filter, Spark also prunes
    buckets and skips row groups that don't contain them.
    """
    if fits_broadcast(df):
        return df
    keys_df = materialize(keys_df.distinct())
    if bucket_column:
        key_values = [
            key for (key,) in keys_df.select(bucket_column).head(MAX_PUSHDOWN_KEYS + 1)
        ]
        if len(key_values) <= MAX_PUSHDOWN_KEYS:
            column = col(bucket_column)
            key_filter = column.isin([key for key in key_values if key is not None])
            df = df.filter(
                key_filter | column.isNull() if None in key_values else key_filter
            )
    if not fits_broadcast(keys_df):
        return df
    return join_on(df, keys_df, keys_df.columns, "left_semi", null_safe=True)


def build_day_filter(epoch_days: Collection[int]) -> Column:
    """Build a Parquet pushdown predicate covering `epoch_days` (days since 1970-01-01)."""
    if not epoch_days:
        return lit(False)
    gaps = (
        (prev_day, next_day)
        for prev_day, next_day in pairwise(sorted(epoch_days))
        if next_day > prev_day + 1
    )
    largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_DAY_RANGES - 1]
    bounds = sorted(
        [
            min(epoch_days),
            *(day for gap in largest_gaps for day in gap),
            max(epoch_days),
        ]
    )
    return any_of(
        col(ROW_HOUR).between(
            first_day * HOURS_PER_DAY, (last_day + 1) * HOURS_PER_DAY - 1
        )
        for first_day, last_day in zip(bounds[0::2], bounds[1::2])
    )
