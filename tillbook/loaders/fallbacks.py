"""Fallback rows for restoring a settlement group when its pull is rolled back.

When a pull replaces a group, the previous rows are saved to a log partitioned by the pull's date.
The new header points to them, so a rollback reads one day of the log and no earlier snapshot.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from tillbook.books.transaction import Transaction
from tillbook.operators.joins import lookup_join
from tillbook.operators.unions import union_by_name
from tillbook.schemas import FALLBACK, FALLBACK_ROWS, Table
from tillbook.storage.layout import get_candidate_partitions

FALLBACK_KEY = ("feg_id", *FALLBACK)


def fallback_pointer_columns(
    transaction: Transaction, is_inherited: Column
) -> dict[str, Column]:
    """Return the columns that link a planned group's new header to its fallback rows."""
    new_pointer = dict(zip(FALLBACK, (col("pulled_at"), lit(transaction.base.version))))
    return {
        name: when(is_inherited, col("stored")[name]).otherwise(value)
        for name, value in new_pointer.items()
    }


def save_fallback_rows(
    transaction: Transaction,
    headers: DataFrame,
    previous_rows: Mapping[Table, DataFrame],
) -> None:
    """Append each table's `previous_rows` to the fallback log if their `feg_id` is in `headers`."""
    packed_rows = union_by_name(
        df.select("feg_id", "id", struct(*table.written_columns).alias(table.name))
        for table, df in previous_rows.items()
    )
    fallback_keys = headers.select(*FALLBACK_KEY)
    transaction.append(
        FALLBACK_ROWS,
        lookup_join(packed_rows, fallback_keys, ["feg_id"], spread_by=["id"]),
    )


def fallback_rows(transaction: Transaction, rollback_groups: DataFrame) -> DataFrame:
    """Read the struct-packed rows referenced by the `stored` headers of these planned groups."""
    fallback_keys = rollback_groups.select(
        "feg_id", *(f"stored.{name}" for name in FALLBACK)
    )
    logged_rows = transaction.read(
        FALLBACK_ROWS, get_candidate_partitions(FALLBACK_ROWS, fallback_keys)
    )
    struct_columns = FALLBACK_ROWS.value_columns
    return lookup_join(
        logged_rows, fallback_keys, FALLBACK_KEY, "left_semi", spread_by=struct_columns
    )


def unpack_fallback_rows(fallbacks: DataFrame, table: Table) -> DataFrame:
    """Extract one table's rows from the output of `fallback_rows`."""
    return fallbacks.filter(col(table.name).isNotNull()).select(f"{table.name}.*")
