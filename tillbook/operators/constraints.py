"""Validate rows against constraints that Parquet does not enforce."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from tillbook.functions.columns import any_of
from tillbook.operators.joins import lookup_join
from tillbook.storage.scratch import materialize


class FieldCheck(NamedTuple):
    """A validation rule for one field, and the condition under which a row violates it."""

    field: str
    rule: str
    broken: Column


def required(*fields: str) -> list[FieldCheck]:
    return [FieldCheck(field, "required", col(field).isNull()) for field in fields]


def check_max_length(length: int, *fields: str) -> list[FieldCheck]:
    return [FieldCheck(field, "too_long", F.length(field) > length) for field in fields]


def check_exact_length(length: int, *fields: str) -> list[FieldCheck]:
    return [
        FieldCheck(field, "wrong_length", F.length(field) != length) for field in fields
    ]


def check_allowed_values(values: Sequence[str], *fields: str) -> list[FieldCheck]:
    return [FieldCheck(field, "unknown", ~col(field).isin(*values)) for field in fields]


def check_non_negative(*fields: str) -> list[FieldCheck]:
    return [FieldCheck(field, "negative", col(field) < 0) for field in fields]


def find_orphan_keys(
    foreign_keys: DataFrame,
    parent_keys: DataFrame,
    compared_as: Callable[[str], Column] = col,
) -> DataFrame:
    """Return the distinct non-null foreign keys that have no matching parent key.

    Both inputs must have a single column. Orphans are usually few, so joining them back to a wide
    table avoids shuffling it.
    """
    child_df = foreign_keys.toDF("value").dropna().distinct()
    parent_df = parent_keys.toDF("key").distinct()
    return materialize(
        child_df.join(
            parent_df, compared_as("value") == compared_as("key"), "left_anti"
        )
    )


def find_violations(
    df: DataFrame,
    id_columns: Sequence[str],
    checks: Sequence[FieldCheck],
    orphan_keys: Mapping[str, DataFrame],
) -> DataFrame:
    """Return one row per violation, with the row's `id_columns`, the `field` and the `rule`.

    All checks run in one pass. `orphan_keys` maps each foreign key field to its unmatched values,
    as returned by `find_orphan_keys`.
    """
    checks = list(checks)
    for field, orphans in orphan_keys.items():
        flag_column = f"_unknown_{field}"
        flagged_orphans = orphans.toDF(field).withColumn(flag_column, lit(True))
        df = lookup_join(df, flagged_orphans, [field], "left", spread_by=id_columns)
        checks.append(FieldCheck(field, "unknown", col(flag_column).isNotNull()))
    violations = array(
        *(
            when(
                is_violated, struct(lit(field).alias("field"), lit(rule).alias("rule"))
            )
            for field, rule, is_violated in checks
        )
    )
    invalid_df = df.filter(any_of(check.broken for check in checks))
    return invalid_df.select(*id_columns, inline(violations)).filter(
        col("rule").isNotNull()
    )


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the values of a unique key that occur more than once, with their `count`.

    Keys containing a null are never treated as duplicates.
    """
    return (
        df.dropna(subset=list(key_columns))
        .groupBy(*key_columns)
        .count()
        .filter(col("count") > 1)
    )
