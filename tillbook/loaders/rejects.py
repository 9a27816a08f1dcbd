"""Write invalid input to the rejects table, with a reason, instead of failing the run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct, to_json

from tillbook.books.transaction import Transaction
from tillbook.functions.columns import ColumnOrName, as_column
from tillbook.operators.unions import union_by_name
from tillbook.schemas import REJECTS


def rejected(
    df: DataFrame,
    reason: ColumnOrName,
    *,
    target: str,
    origin: ColumnOrName,
    identity: Sequence[str],
    content: Sequence[str],
) -> DataFrame:
    """Return the rows with a non-null `reason`, projected to the rejects table schema.

    Args:
        target: name of the table the rows were being loaded into.
        origin: the source file, feed or settlement group.
        identity: columns that identify a row within its origin, serialized as JSON.
        content: columns that hold the offending data, serialized as JSON.
    """
    return df.filter(as_column(reason).isNotNull()).select(
        lit(target).alias("target"),
        as_column(origin).alias("origin"),
        to_json(struct(*identity)).alias("record"),
        as_column(reason).alias("reason"),
        to_json(struct(*content)).alias("content"),
    )


def write_rejects(transaction: Transaction, *rejects: DataFrame) -> None:
    """Write reject records in the transaction, skipping any that are already stored."""
    all_rejects = union_by_name(rejects)
    transaction.add_missing(
        REJECTS, all_rejects.withColumns(transaction.stamp.on_insert())
    )
