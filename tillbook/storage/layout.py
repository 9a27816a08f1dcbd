"""Table partitioning and bucketing, designed so that a small batch touches few files.

    TABLE/WRITE_ID/part=VALUE/           the rows with one value of `partition_by`
    TABLE/WRITE_ID/part=VALUE_3of16/     one *slice* (sub-partition), hashed on `slice_by`
    TABLE/WRITE_ID-64/part=VALUE/        a Spark table with 64 buckets, hashed on `lookup_by`

Slices limit how much a batch rewrites, and buckets limit how much it reads. Both scale with data
volume: rewritten directories are split to target the session's advisory partition size.
"""

import math
import re
from collections import defaultdict
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    map_from_arrays,
    pmod,
    try_element_at,
    when,
    xxhash64,
)

from tillbook.functions.columns import fill_null
from tillbook.operators.joins import estimate_size_bytes
from tillbook.operators.unions import union_by_name
from tillbook.schemas import Table, schema_ddl
from tillbook.storage.buckets import read_bucketed, write_bucketed
from tillbook.storage.files import SharedPath

SINGLE_PARTITION = "all"
NULL_PARTITION_VALUE = "none"

# Slice and bucket counts are powers of two. New partitions use a default, as their size is unknown.
SPLIT_COUNTS = tuple(1 << power for power in range(13))
NEW_PARTITION_SLICES = 16

# Assume that a table's initial load spans two years of monthly partitions.
TYPICAL_PARTITION_COUNT = 24


def partition_of(folder: str) -> str:
    return folder.rpartition("/part=")[2]


def _parse_partition_name(partition: str) -> tuple[str, int]:
    match = re.fullmatch(r"(.*)_\d+of(\d+)", partition)
    return (match[1], int(match[2])) if match else (partition, 1)


def _partition_value(table: Table, value: Column | None = None) -> Column:
    if value is None:
        value = (
            expr(table.partition_by) if table.partition_by else lit(SINGLE_PARTITION)
        )
    return fill_null(value.cast("string"), NULL_PARTITION_VALUE)


def _slice_index(table: Table, num_slices: Column) -> Column:
    return pmod(
        xxhash64(col(table.slice_by).cast(table.columns[table.slice_by])), num_slices
    )


def _choose_split_count(spark: SparkSession, size_bytes: float) -> int:
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    min_splits = math.ceil(
        size_bytes
        / spark._jvm.org.apache.spark.util.Utils.byteStringAsBytes(advisory_size)
    )
    return next(
        (count for count in SPLIT_COUNTS if count >= min_splits), SPLIT_COUNTS[-1]
    )


def get_candidate_partitions(
    table: Table, df: DataFrame, partition_expr: Column | None = None
) -> set[str]:
    """Return every partition that could contain a row of `df`, for all possible slice counts.

    `partition_expr` overrides the table's `partition_by`. Partition values are days or months, so
    few are collected to the driver.
    """
    finest_slice = (
        _slice_index(table, lit(SPLIT_COUNTS[-1])) if table.slice_by else lit(None)
    )
    partitions = set()
    for value, index in (
        df.select(_partition_value(table, partition_expr), finest_slice)
        .distinct()
        .collect()
    ):
        partitions.add(value)
        if table.slice_by:
            partitions.update(
                f"{value}_{index % count}of{count}" for count in SPLIT_COUNTS[1:]
            )
    return partitions


@dataclass(frozen=True)
class Layout:
    """Slice and bucket counts for a write. `slices_by_value` overrides `slices` per partition value."""

    slices: int = 1
    slices_by_value: Mapping[str, int] = field(default_factory=dict)
    buckets: int = 1

    @classmethod
    def for_rows(cls, table: Table, df: DataFrame) -> "Layout":
        """Choose the layout for an initial load. `df` is file-backed, so its size is known."""
        num_partitions = TYPICAL_PARTITION_COUNT if table.partition_by else 1
        num_splits = _choose_split_count(
            df.sparkSession, estimate_size_bytes(df) / num_partitions
        )
        return cls(slices=num_splits, buckets=num_splits)

    @classmethod
    def following(
        cls,
        spark: SparkSession,
        root: str,
        table: Table,
        folders: Collection[str],
        replaced_folders: Collection[str],
    ) -> "Layout":
        """Choose the layout for a write that replaces `replaced_folders` among a table's `folders`."""
        min_slices = NEW_PARTITION_SLICES if table.partition_by else 1
        slice_counts = defaultdict(lambda: min_slices)
        sizes = defaultdict(int)
        fractions = defaultdict(float)
        for value, count in map(_parse_partition_name, set(map(partition_of, folders))):
            slice_counts[value] = max(slice_counts[value], count)
        if table.slice_by or table.lookup_by:
            for value, count in map(
                _parse_partition_name, set(map(partition_of, replaced_folders))
            ):
                fractions[value] += 1 / count
            for folder in replaced_folders:
                value, _ = _parse_partition_name(partition_of(folder))
                sizes[value] += SharedPath(spark, f"{root}/{folder}").size()
        split_counts = {
            value: _choose_split_count(spark, size / fractions[value])
            for value, size in sizes.items()
        }
        new_slice_counts = {
            value: max(count, split_counts.get(value, 1))
            for value, count in slice_counts.items()
        }
        return cls(min_slices, new_slice_counts, max(split_counts.values(), default=1))

    def _partition(self, table: Table) -> Column:
        value = _partition_value(table)
        num_slices = lit(self.slices)
        if not table.slice_by:
            return value
        if overrides := {
            name: n for name, n in self.slices_by_value.items() if n != self.slices
        }:
            override_map = map_from_arrays(
                lit(list(overrides)), lit(list(overrides.values()))
            )
            num_slices = coalesce(try_element_at(override_map, value), num_slices)
        slice_name = concat(
            value, lit("_"), _slice_index(table, num_slices), lit("of"), num_slices
        )
        return when(num_slices > 1, slice_name).otherwise(value)

    def write(self, root: str, table: Table, df: DataFrame) -> list[str]:
        """Write `df` and return the new partition directories, relative to `root`."""
        folder = f"{table.name}/{uuid4().hex}"
        df = df.withColumn("part", self._partition(table))
        if table.lookup_by and self.buckets > 1:
            folder = f"{folder}-{self.buckets}"
            df = df.repartition(self.buckets, table.lookup_by)
            write_bucketed(
                df, f"{root}/{folder}", table.lookup_by, self.buckets, within=["part"]
            )
        else:
            if table.slice_by or table.partition_by and not table.is_by_day:
                df = df.hint("rebalance", "part")
            df.write.partitionBy("part").parquet(f"{root}/{folder}")
        partitions = SharedPath(df.sparkSession, f"{root}/{folder}").names_like(
            "part=*"
        )
        return [f"{folder}/{name}" for name in partitions]


def read_folders(
    spark: SparkSession, root: str, table: Table, folders: Collection[str]
) -> DataFrame:
    """Read the given partition directories of a table into a single DataFrame."""
    columns = table.all_columns
    if not folders:
        null_columns = (
            f"cast(null as {data_type}) as {name}"
            for name, data_type in columns.items()
        )
        return spark.range(0).filter("false").selectExpr(*null_columns)
    dfs, unbucketed_paths = [], []
    for folder in folders:
        path = f"{root}/{folder}"
        num_buckets = folder.split("/")[1].partition("-")[2]
        if num_buckets:
            dfs.append(
                read_bucketed(
                    spark, path, schema_ddl(columns), table.lookup_by, int(num_buckets)
                )
            )
        else:
            unbucketed_paths.append(path)
    if unbucketed_paths:
        dfs.append(
            spark.read.schema(schema_ddl(columns)).parquet(
                *unbucketed_paths, recursiveFileLookup=True
            )
        )
    return union_by_name(dfs)
