"""Resolve conflicts on the ledger's unique event key.

Dated ledger rows must be unique by time, type, order and SKU. A *claim* is a candidate row for such
a key. Its `fed_by` column identifies the feed group it was ingested from, or is null for rows from
the initial load. Initial rows take precedence, ordered by id, followed by feed rows, ordered by
group. Precedence is independent of arrival order, so the resulting ledger is too.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, struct, when

from tillbook.functions.columns import ColumnOrName, as_column
from tillbook.operators.joins import lookup_join
from tillbook.operators.settlements import EVENT_UNIQUE_KEY


def origin(fed_by: ColumnOrName = "fed_by") -> Column:
    return when(as_column(fed_by).isNull(), "stored").otherwise("feed")


def _rank() -> Column:
    return struct("fed_by", "id")


def find_key_conflicts(claims: DataFrame) -> DataFrame:
    """Return the keys with multiple claims, with the winning claim's rank in `holder`."""
    return (
        claims.dropna(subset=list(EVENT_UNIQUE_KEY))
        .groupBy(*EVENT_UNIQUE_KEY)
        .agg(count("*").alias("claim_count"), F.min(_rank()).alias("holder"))
        .filter(col("claim_count") > 1)
        .drop("claim_count")
    )


def with_rejection_reason(
    claims: DataFrame, conflicts: DataFrame, keep_stored_duplicates: bool
) -> DataFrame:
    """Add each claim's rejection reason as `refusal`, or null if the claim is accepted.

    With `keep_stored_duplicates`, rows from the initial load are never rejected, even if they
    duplicate each other.
    """
    is_rejected = _rank() != col("holder")
    if keep_stored_duplicates:
        is_rejected &= col("fed_by").isNotNull()
    rejection_reason = when(
        is_rejected, concat(lit("duplicate_of_"), origin("holder.fed_by"))
    )
    joined = lookup_join(claims, conflicts, EVENT_UNIQUE_KEY, "left", spread_by=["id"])
    return joined.withColumn("refusal", rejection_reason).drop("holder")
