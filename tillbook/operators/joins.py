"""Skew-resistant joins between a large fact table and a lookup table."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    try_element_at,
    xxhash64,
)

from tillbook.functions.columns import all_of, fill_null
from tillbook.operators.frequent import find_frequent_items

# A key is hot if its share of the rows would fill a shuffle partition, with the threshold clamped
# to these bounds. The lower bound also caps the number of hot keys.
MIN_HOT_SHARE, MAX_HOT_SHARE = 0.0001, 0.005

# Hot keys are salted into slices of about this fraction of an average shuffle partition.
SLICE_PARTITION_FRACTION = 1 / 8


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    condition: Column | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Inner or left join on same-named keys and an optional condition, keeping the left keys."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    predicates = [
        col(key).eqNullSafe(col(alias)) if null_safe else col(key) == col(alias)
        for key, alias in right_aliases.items()
    ]
    if condition is not None:
        predicates.append(condition)
    return left.join(
        right.withColumnsRenamed(right_aliases), all_of(predicates), how
    ).drop(*right_aliases.values())


def estimate_size_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= max(threshold, 0)


def compute_hot_key_slices(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map each hot key's hash to the number of slices it needs. Reads only the key columns."""
    spark = df.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    min_share = min(max(1 / num_partitions, MIN_HOT_SHARE), MAX_HOT_SHARE)
    hot_keys = find_frequent_items(df, lit("all"), xxhash64(*keys), min_share).collect()
    slice_counts = {
        row.item: math.ceil(
            row.estimate / row.row_count * num_partitions / SLICE_PARTITION_FRACTION
        )
        for row in hot_keys
    }
    return {key_hash: count for key_hash, count in slice_counts.items() if count > 1}


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    condition: Column | None = None,
    null_safe: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Join like `join_on`, salting hot keys to handle skew in `facts`.

    If the lookup table is within the broadcast threshold, Spark broadcasts it and does not shuffle
    the facts. Otherwise, hot keys are detected with a sketch of the fact keys. Their fact rows are
    salted with a hash of the `spread_by` columns, which is deterministic across retries, and only
    their lookup rows are replicated, once per salt. `tasks` sets the minimum parallelism of the
    shuffle join, for cases where input size is a poor estimate of the work.
    """
    if fits_broadcast(lookup):
        return join_on(
            facts, lookup, keys, how, condition=condition, null_safe=null_safe
        )

    def shuffle_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
        if tasks:
            left = left.repartition(tasks, *on)
            right = right.repartition(tasks, *on)
        return join_on(left, right, on, how, condition=condition, null_safe=null_safe)

    slice_counts = compute_hot_key_slices(facts, keys)
    if not slice_counts:
        return shuffle_join(facts, lookup, keys)

    slices_by_hash = map_from_arrays(
        lit(list(slice_counts)).cast("array<bigint>"), lit(list(slice_counts.values()))
    )
    # Equal numbers hash differently across types, so cast both sides to the fact table's key types.
    key_hash = xxhash64(
        *(col(key).try_cast(facts.schema[key].dataType) for key in keys)
    )
    num_slices = fill_null(try_element_at(slices_by_hash, key_hash), 1)
    salted_facts = facts.withColumn("_salt", pmod(F.hash(*spread_by), num_slices))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_slices - 1))
    )
    return shuffle_join(salted_facts, replicated_lookup, [*keys, "_salt"]).drop("_salt")
