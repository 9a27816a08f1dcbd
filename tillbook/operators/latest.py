"""Deduplicate to the latest record per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key, according to the `order` columns.

    Uses an aggregate rather than a window: each task partially aggregates before the shuffle, so
    even a heavily skewed key costs no more than any other. All columns are carried through the
    aggregation, so select only the required ones first.
    """
    values = struct(*(name for name in df.columns if name not in keys))
    latest = df.groupBy(*keys).agg(max_by(values, struct(*order)).alias("chosen"))
    return latest.select(*keys, "chosen.*")
