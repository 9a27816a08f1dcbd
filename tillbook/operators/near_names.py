"""Fuzzy name matching by edit distance, using blocking to avoid a cross join.

If two names are k edits apart, deleting at most k characters from each yields the same string
(Bocek et al., "Fast Similarity Search in Large Dictionaries", 2007). These deletion variants are
the blocking keys. Unlike a shared token such as "Ltd", a shared variant implies that two names are
similar, so block sizes stay proportional to the result.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    explode,
    left,
    levenshtein,
    lit,
    overlay,
    right,
    sequence,
    when,
    xxhash64,
)

from tillbook.operators.joins import lookup_join
from tillbook.storage.scratch import materialize

# Long names are reduced to a prefix and suffix of this length for blocking. This bounds the key
# count without losing matches, since the reduced names are no further apart than the full names.
END_CHARACTERS = 32

# Each name expands to hundreds of keys, so Spark's size-based partitioning underestimates the work.
KEYS_PER_TASK = 500_000

# Byte size is also a poor estimate of a block's pair count, which is quadratic in its name count.
PAIRS_PER_TASK = 500_000


def _prefix_and_suffix(name: Column, affix_length: int) -> Column:
    affixes = concat(left(name, lit(affix_length)), right(name, lit(affix_length)))
    return when(F.length(name) > 2 * affix_length, affixes).otherwise(name)


def blocking_keys(names: DataFrame, max_deletions: int, affix_length: int) -> DataFrame:
    """Explode each name into its variants with up to `max_deletions`, hashed as `block`."""
    variant, position = col("rest"), col("place")
    df = names.withColumns(
        {"rest": _prefix_and_suffix(col("name"), affix_length), "place": lit(1)}
    )
    for _ in range(max_deletions):
        # Deletions are applied left to right. The position past the end is a no-op.
        df = df.withColumn("place", explode(sequence(position, F.length(variant) + 1)))
        df = df.withColumn("rest", overlay(variant, lit(""), position, 1))
    return df.select(*names.columns, xxhash64(variant).alias("block"))


def _estimate_key_tasks(names: DataFrame, max_deletions: int, affix_length: int) -> int:
    """Return a task count targeting `KEYS_PER_TASK` keys per task, with at least one per core."""
    length_counts = (
        names.groupBy(F.length(_prefix_and_suffix(col("name"), affix_length)))
        .count()
        .dropna()
    )
    num_keys = sum(
        count * math.comb(length, num_deletions)
        for length, count in length_counts.collect()
        for num_deletions in range(max_deletions + 1)
    )
    return max(
        math.ceil(num_keys / KEYS_PER_TASK),
        names.sparkSession.sparkContext.defaultParallelism,
    )


def _estimate_pair_tasks(candidates: DataFrame, key_tasks: int) -> int:
    """Return a task count targeting `PAIRS_PER_TASK` pairs per task, with at least one per core."""
    blocks = (
        candidates.select("block", "is_target")
        .repartition(key_tasks, "block")
        .groupBy("block")
    )
    pair_counts = blocks.agg((F.count("*") * count_if("is_target")).alias("pairs"))
    num_pairs = pair_counts.agg(F.sum("pairs")).first()[0] or 0
    num_cores = candidates.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(num_pairs / PAIRS_PER_TASK), num_cores)


def find_fuzzy_matches(
    names: DataFrame, max_distance: int, affix_length: int = END_CHARACTERS
) -> DataFrame:
    """Pair each `name` with every `other` name flagged `is_target` within `max_distance` edits.

    `names` must be materialized and unique by name. `distance` is the Levenshtein distance: the
    minimum number of single code point insertions, deletions and substitutions.
    """
    key_tasks = _estimate_key_tasks(names, max_distance, affix_length)
    repartitioned = names.select("name", "is_target").repartition(key_tasks, "name")
    keys = blocking_keys(repartitioned, max_distance, affix_length)
    # Almost all blocks contain a single name. Drop them first to keep those rows out of the join.
    name_hashes = keys.select("block", xxhash64("name").alias("mark")).repartition(
        key_tasks, "block"
    )
    shared_blocks = name_hashes.groupBy("block").agg(
        (F.min("mark") < F.max("mark")).alias("is_shared")
    )
    shared_blocks = materialize(shared_blocks.filter("is_shared").select("block"))
    candidates = lookup_join(
        keys, shared_blocks, ["block"], "left_semi", spread_by=["name"], tasks=key_tasks
    )
    candidates = materialize(candidates.distinct())

    pair_tasks = _estimate_pair_tasks(candidates, key_tasks)
    queries = candidates.select("block", "name").repartition(pair_tasks, "name")
    targets = candidates.filter("is_target").select("block", col("name").alias("other"))
    distance = levenshtein("name", "other", max_distance)
    pairs = lookup_join(
        queries,
        targets,
        ["block"],
        spread_by=["name"],
        condition=distance > 0,
        tasks=pair_tasks,
    )
    # A pair appears once per shared block. Partitioning by name colocates the duplicates.
    pairs = pairs.select("name", "other").repartition(pair_tasks, "name").distinct()
    return pairs.withColumn("distance", distance)
