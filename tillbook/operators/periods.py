"""Range join of dated facts to periods that scales to any number of periods per key.

Joining on the key alone compares each fact with every period of that key. For keys with a long
history, dates are therefore binned into *blocks*, and the block is added to the join key. Each fact
falls in one block and each period is replicated to every block it overlaps, so there are no
duplicate matches and outer joins need no post-processing.

A key's block width is its average period length. This keeps replication below three rows per period
on average, whether the periods are consecutive, overlapping or open-ended.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    unix_date,
)

from tillbook.functions.columns import fill_null
from tillbook.operators.joins import estimate_size_bytes, lookup_join
from tillbook.storage.scratch import ScratchSpace

# Up to this many periods per key, comparing a fact with all of them is cheaper than binning.
SHORT_HISTORY_THRESHOLD = 32

# Binning takes a few extra jobs, costing about as much as comparing this many bytes of facts with
# one period each.
PREPARATION_BYTES = 1 << 32


def _period_bounds() -> tuple[Column, Column]:
    """Return a period's start and end as epoch days. Open-ended periods end at `date.max`."""
    dates = (col("start_date"), fill_null("end_date", date.max))
    start, end = (unix_date(day).cast("bigint") for day in dates)
    return start, end


def _clamp_to_grid(day: Column) -> Column:
    return least(greatest(day, col("_grid.first")), col("_grid.last"))


def _block_index(day: Column) -> Column:
    """Return the day's block index in its key's `_grid`, or 0 if the key has no grid."""
    offset = _clamp_to_grid(day) - col("_grid.first")
    return fill_null(call_function("div", offset, col("_grid.width")), 0)


def _build_long_history_grids(
    periods: DataFrame, keys: Sequence[str], threshold: int
) -> DataFrame:
    """Return keys with more than `threshold` periods, with their `_grid`'s `first` and `last` day.

    Blocks before the earliest end or after the latest start would not prune any periods. Excluding
    those ranges prevents an outlier, such as a period starting in 1970, from widening every block.
    """
    start, end = _period_bounds()
    min_end, max_start = F.min(end), F.max(start)
    grid = struct(least(min_end, max_start).alias("first"), max_start.alias("last"))
    return (
        periods.groupBy(*keys)
        .agg(count("*").alias("_periods"), grid.alias("_grid"))
        .filter(col("_periods") > threshold)
        .drop("_periods")
    )


def _with_block_widths(
    periods: DataFrame, grids: DataFrame, keys: Sequence[str]
) -> DataFrame:
    start, end = map(_clamp_to_grid, _period_bounds())
    width = ceil(avg(greatest(end - start, lit(0)) + 1))
    return (
        lookup_join(periods, grids, keys, spread_by=["start_date"])
        .groupBy(*keys, "_grid")
        .agg(width.alias("_width"))
        .select(*keys, col("_grid").withField("width", col("_width")).alias("_grid"))
    )


def period_join(
    facts: DataFrame,
    periods: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    day: Column,
    condition: Column,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join like `lookup_join`, comparing each fact only with the periods near its `day`.

    Each period has a `start_date` and an `end_date`, which is null if open-ended. `condition`
    determines the matches and must not be true for a null day or a day outside those bounds.
    `periods` is scanned several times. Size estimates affect which keys are binned, but never the
    result.
    """
    threshold = max(
        SHORT_HISTORY_THRESHOLD, PREPARATION_BYTES // max(estimate_size_bytes(facts), 1)
    )
    grids = _build_long_history_grids(periods, keys, threshold)
    if grids.isEmpty():
        return lookup_join(
            facts, periods, keys, how, spread_by=spread_by, condition=condition
        )

    scratch = ScratchSpace(facts.sparkSession)
    grids = scratch.materialize(
        _with_block_widths(periods, scratch.materialize(grids), keys)
    )
    start, end = _period_bounds()
    binned_periods = scratch.materialize(
        lookup_join(
            periods.filter(start <= end), grids, keys, "left", spread_by=["start_date"]
        )
        .withColumn("_block", explode(sequence(_block_index(start), _block_index(end))))
        .drop("_grid")
    )
    binned_facts = (
        lookup_join(facts, grids, keys, "left", spread_by=spread_by)
        .withColumn("_block", _block_index(unix_date(day).cast("bigint")))
        .drop("_grid")
    )
    return lookup_join(
        binned_facts,
        binned_periods,
        [*keys, "_block"],
        how,
        spread_by=spread_by,
        condition=condition,
    ).drop("_block")
