"""Frequent item detection using mergeable sketches, without shuffling the items themselves."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    spark_partition_id,
)

# A sketch tracking n items has an error below 3.5 / n of the row count, so this factor keeps the
# error under a third of the requested share.
TRACKED_PER_RESULT = 12

# Per-task sketches are pre-merged into this many buckets so that no single task receives them all.
MERGE_BUCKETS = 64


def find_frequent_items(
    df: DataFrame, group: Column, item: Column, min_share: float
) -> DataFrame:
    """Return the items whose estimated count is at least `min_share` of their group's rows.

    The result has `group`, `item`, the group's exact `row_count` and the item's count `estimate`.
    """
    max_results = math.ceil(1.5 / min_share)
    max_items_tracked = lit(math.ceil(TRACKED_PER_RESULT / min_share))
    partial_sketches = (
        df.withColumn("lane", spark_partition_id() % MERGE_BUCKETS)
        .groupBy(group.alias("group"), "lane")
        .agg(
            count("*").alias("row_count"),
            call_function("approx_top_k_accumulate", item, max_items_tracked).alias(
                "sketch"
            ),
        )
    )
    merged = partial_sketches.groupBy("group").agg(
        F.sum("row_count").alias("row_count"),
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
    )
    top_k = call_function("approx_top_k_estimate", col("sketch"), lit(max_results))
    return merged.select(
        "group", "row_count", inline(top_k).alias("item", "estimate")
    ).filter(col("estimate") >= col("row_count") * min_share)
