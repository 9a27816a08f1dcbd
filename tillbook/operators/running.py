"""Skew-resistant ordered computations that avoid processing a whole key in one task.

A plain window sorts all rows of a key in a single partition. Here the caller supplies a *band*, a
coarse bucket that is monotonic in the row order, such as the hour of a timestamp. Rows are sorted
only within their key and band, and only per-band summaries are combined across bands. If any number
of rows may share a timestamp, use `with_range_bands` to derive bands from the data distribution.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    first,
    floor,
    lag,
    lead,
    lit,
    log1p,
    signum,
    spark_partition_id,
    when,
)

from tillbook.functions.columns import ColumnOrName, as_column
from tillbook.operators.unions import union_by_name
from tillbook.storage.scratch import materialize

Aggregate = Callable[[str], Column]

# Number of bands per factor of e, so adjacent bands differ by about 0.1%.
MAGNITUDE_BANDS = 1000


def magnitude_band(column: ColumnOrName) -> Column:
    """Return a log-scale band for a numeric column, so that any value range spans few bands."""
    value = as_column(column).cast("double")
    return floor(signum(value) * log1p(F.abs(value)) * MAGNITUDE_BANDS)


def with_range_bands(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Range-partition and materialize `df`, adding the partition id as an ordered `band`.

    Each band is one shuffle partition, so a skewed key is split as finely as its distribution
    requires. Rows with equal keys and order values share a band.
    """
    partitioned = df.repartitionByRange(*keys, *order)
    return materialize(partitioned.withColumn("band", spark_partition_id()))


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    band: Column,
    order: Sequence[ColumnOrName],
    **measures: tuple[Aggregate, Column],
) -> DataFrame:
    """Add running aggregates per key, up to and including the current row and its ties.

    Each measure is `name=(aggregate, value)`, where the aggregate is `F.sum`, `F.min` or
    `F.max`. It adds the running column `name`, and `name_overall` over all rows of the key. `df` is
    scanned twice, so it should be materialized or be the direct output of an aggregation.
    """
    banded = df.withColumns(
        {"_band": band, "_carried": lit(False)}
        | {name: value for name, (_, value) in measures.items()}
    )
    agg_exprs = {name: agg_func(name) for name, (agg_func, _) in measures.items()}
    key_window = Window.partitionBy(*keys).orderBy("_band")
    preceding_bands = key_window.rowsBetween(Window.unboundedPreceding, -1)
    all_bands = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    band_offsets = (
        banded.groupBy(*keys, "_band")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .withColumns(
            {"_carried": lit(True)}
            | {name: expr.over(preceding_bands) for name, expr in agg_exprs.items()}
            | {
                f"{name}_overall": expr.over(all_bands)
                for name, expr in agg_exprs.items()
            }
        )
    )
    running_window = Window.partitionBy(*keys, "_band").orderBy(
        desc("_carried"), *order
    )
    return (
        union_by_name([banded, band_offsets])
        .withColumns(
            {name: expr.over(running_window) for name, expr in agg_exprs.items()}
            | {
                f"{name}_overall": first(f"{name}_overall").over(running_window)
                for name in agg_exprs
            }
        )
        .filter(~col("_carried"))
        .drop("_band", "_carried")
    )


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the exact median of each key's non-null values from a histogram.

    Returns the keys, `value_count`, and the middle values `lower_median` and `upper_median`,
    which are equal when the count is odd.
    """
    histogram = df.filter(col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    cumulative = with_running_aggregates(
        histogram,
        keys,
        magnitude_band(value_col),
        [value_col],
        place=(F.sum, col("count")),
    )
    doubled_rank = col("place") * 2
    total_count = col("place_overall")
    return cumulative.groupBy(*keys).agg(
        F.max(total_count).alias("value_count"),
        F.min(when(doubled_rank >= total_count, col(value_col))).alias("lower_median"),
        F.min(when(doubled_rank > total_count, col(value_col))).alias("upper_median"),
    )


def get_last_value_change(
    df: DataFrame,
    keys: Sequence[str],
    bands: Sequence[Column],
    order: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Return the last row per key whose non-null `value_col` differs from the previous row's.

    A key's first row counts as a change. Each band keeps only its last two changes: the last as
    the candidate, and the one before it to confirm that the candidate is a change. Order `bands`
    from fine to coarse, so that a high-volume hour is first reduced second by second.
    """

    def keep_last_changes(
        input_df: DataFrame, partition_cols: Sequence[ColumnOrName], n: int
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        return (
            input_df.withColumn(
                "_keep", ~lag(value_col).over(window).eqNullSafe(col(value_col))
            )
            .filter("_keep")
            .withColumn("_keep", lead(value_col, n).over(window).isNull())
            .filter("_keep")
            .drop("_keep")
        )

    for band in bands:
        df = keep_last_changes(df.withColumn("_band", band), [*keys, "_band"], 2).drop(
            "_band"
        )
    return keep_last_changes(df, keys, 1)
