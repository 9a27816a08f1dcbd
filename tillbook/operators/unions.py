"""Helpers for unioning multiple DataFrames."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

# Larger than any real partition count, so coalescing to it never merges partitions.
ALL_PARTITIONS = 1 << 30


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Use this instead of `union`. If all inputs are partitioned by the same key, Spark 4.1 skips
    the next shuffle on that key. If an input then reuses another branch's shuffle, the inputs are
    no longer co-partitioned, and a window or aggregate silently processes each key twice. The
    no-op `coalesce` hides the partitioning from the planner, which preserves the shuffle.
    """
    result, *rest = dfs
    for df in rest:
        result = result.unionByName(
            df.coalesce(ALL_PARTITIONS), allowMissingColumns=True
        )
    return result
