"""Read and write Parquet directories as bucketed tables.

Spark gets bucketing metadata only from its catalog, so a directory is temporarily registered as
an external table while it is written or opened. Dropping the table does not delete its files.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# Spark's default limit on the number of buckets per table.
MAX_BUCKETS = 100_000


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"tillbook_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_bucketed(
    df: DataFrame,
    path: str,
    bucket_key: str,
    num_buckets: int,
    sort_columns: Sequence[str] = (),
    within: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> None:
    """Write a new directory bucketed by `bucket_key` and sorted by that key and `sort_columns`.

    Each task writes one file per bucket it has rows for, so `df` should be partitioned to match
    the buckets. `within` lists the partition columns; each partition directory can be read as a
    standalone bucketed table. `options` are passed to the Parquet writer.
    """
    writer = (
        df.write.options(**(options or {}))
        .bucketBy(num_buckets, bucket_key)
        .sortBy(bucket_key, *sort_columns)
    )
    with _temp_table_name(df.sparkSession) as table_name:
        writer.saveAsTable(
            table_name, format="parquet", partitionBy=list(within), path=path
        )


def read_bucketed(
    spark: SparkSession,
    path: str,
    schema: str,
    bucket_key: str,
    num_buckets: int,
    sort_columns: Sequence[str] = (),
) -> DataFrame:
    """Read a bucketed directory. Joins on the key avoid a shuffle, and filters on it prune buckets."""
    escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet CLUSTERED BY ({bucket_key}) "
            f"SORTED BY ({', '.join([bucket_key, *sort_columns])}) INTO {num_buckets} BUCKETS LOCATION '{escaped_path}'"
        )
        return spark.table(table_name)
