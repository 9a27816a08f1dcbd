"""Set-based FIFO allocation that avoids iterating over each key's rows.

Supplied units are numbered per key in arrival order, so each supply and each demand maps to a range
of unit numbers. Unmet demand is never backfilled, so a demand's range starts at the cumulative
prior demand minus the maximum shortage so far. Allocation then reduces to running sums, running
maxima and a single sweep that intersects the supply and demand ranges.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, shiftright, struct, when

from tillbook.operators.running import with_range_bands, with_running_aggregates
from tillbook.operators.unions import union_by_name
from tillbook.storage.scratch import materialize

# The sweep sorts ranges within bands of 2 ** UNIT_BAND_BITS units.
UNIT_BAND_BITS = 16


def _with_unit_ranges(
    movements: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add the half-open range [`first_unit`, `end_unit`) that each row supplies or consumes."""
    units = col("units")
    is_demand = col("is_demand")
    supply = when(is_demand, 0).otherwise(units)
    demand = when(is_demand, units).otherwise(0)
    banded = with_range_bands(movements, keys, order)
    band = col("band")
    running_totals = with_running_aggregates(
        banded, keys, band, order, supplied=(F.sum, supply), demanded=(F.sum, demand)
    )
    supplied_before = col("supplied") - supply
    demanded_before = col("demanded") - demand
    max_shortage = (F.max, demanded_before - supplied_before)
    allocated_before = demanded_before - col("shortage")
    start = when(is_demand, allocated_before).otherwise(supplied_before)
    end = least(start + units, "supplied")
    with_shortage = with_running_aggregates(
        materialize(running_totals), keys, band, order, shortage=max_shortage
    )
    return with_shortage.select(
        *movements.columns, start.alias("first_unit"), end.alias("end_unit")
    )


def allocate_fifo(
    movements: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Allocate to each demand the oldest remaining units from earlier supplies with the same key.

    `movements` must be materialized and have positive `units` and an `is_demand` flag. `order` must
    be unique within a key. Returns the keys, the `demand` and `supply` rows as structs, and the
    allocated `units`. Unmet demand is returned as a row with a null supply.
    """
    ranges = materialize(_with_unit_ranges(movements, keys, order))
    is_demand = col("is_demand")
    start = col("first_unit")
    end = col("end_unit")
    row_struct = struct(
        start, end, *(name for name in movements.columns if name not in keys)
    )
    range_starts = (
        ranges.filter(start < end)
        .groupBy(*keys, start)
        .agg(
            F.max(when(is_demand, row_struct)).alias("demand"),
            F.max(when(~is_demand, row_struct)).alias("supply"),
        )
    )
    # From each range start, the most recently started demand and supply overlap until either ends.
    latest_aggs = {side: (F.max, col(side)) for side in ("demand", "supply")}
    filled = with_running_aggregates(
        range_starts, keys, shiftright(start, UNIT_BAND_BITS), [start], **latest_aggs
    )
    overlap = least("demand.end_unit", "supply.end_unit") - start
    allocated = filled.dropna(subset="demand").select(
        *keys, *latest_aggs, overlap.alias("units")
    )
    shortfall = (col("units") - (end - start)).alias("units")
    unmet_demand = ranges.filter(is_demand).select(
        *keys, row_struct.alias("demand"), shortfall
    )
    return union_by_name([allocated, unmet_demand]).filter(col("units") > 0)
