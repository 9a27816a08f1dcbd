"""Enforce uniqueness of the ledger's event key across loads.

A claim is a row competing for an event key. All claims are retained: the accepted one in the ledger
and the rejected ones in `REFUSED_CLAIMS`. When a load adds or removes claims, conflicts on the
affected keys are resolved again and rows move between the two tables.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit, unix_date

from tillbook.books.transaction import Transaction
from tillbook.functions.times import truncate_to_date
from tillbook.operators.claims import find_key_conflicts, with_rejection_reason
from tillbook.operators.joins import lookup_join
from tillbook.operators.settlements import EVENT_UNIQUE_KEY
from tillbook.operators.unions import union_by_name
from tillbook.schemas import LEDGER, REFUSED_CLAIMS
from tillbook.storage.layout import get_candidate_partitions
from tillbook.storage.lookups import build_day_filter


@dataclass(frozen=True)
class LedgerChange:
    """The rows deleted from the ledger, the rows inserted into it, and the newly rejected claims.

    The DataFrames are only valid until the transaction ends.
    """

    removed: DataFrame
    admitted: DataFrame
    refused: DataFrame


def read_current_claims(
    transaction: Transaction, partitions: Collection[str] | None = None
) -> DataFrame:
    """Return the union of ledger rows (`held` is true) and rejected claims (`held` is false)."""
    return union_by_name(
        transaction.read(table, partitions).withColumn("held", lit(table is LEDGER))
        for table in (LEDGER, REFUSED_CLAIMS)
    )


def _find_competing_claims(
    transaction: Transaction, removed_claims: DataFrame, new_claims: DataFrame
) -> DataFrame:
    """Return other claims sharing a key with the removed or new ones, reading only those keys' days."""
    keys = union_by_name(
        claims.select(*EVENT_UNIQUE_KEY) for claims in (removed_claims, new_claims)
    )
    keys = transaction.materialize(keys.dropna().distinct())
    (days,) = keys.agg(collect_set(unix_date(truncate_to_date("posted_dt")))).first()
    candidate_claims = read_current_claims(transaction).filter(build_day_filter(days))
    claims = lookup_join(
        candidate_claims, keys, EVENT_UNIQUE_KEY, "left_semi", spread_by=["id"]
    )
    return transaction.materialize(
        claims.join(removed_claims.select("id"), "id", "left_anti")
    )


def _resolve_claims(
    transaction: Transaction,
    claims: DataFrame,
    removed_claims: DataFrame,
    stored_copies_stay: bool,
) -> LedgerChange:
    """Route each claim to the ledger or `REFUSED_CLAIMS`. New claims have a null `held`."""
    was_accepted = col("held")
    is_accepted = col("refusal").isNull()
    resolved_claims = with_rejection_reason(
        claims, transaction.materialize(find_key_conflicts(claims)), stored_copies_stay
    )
    changed_claims = resolved_claims.filter(~is_accepted.eqNullSafe(was_accepted))
    rows_to_delete = union_by_name(
        [removed_claims, changed_claims.filter(was_accepted.isNotNull())]
    )
    change = LedgerChange(
        rows_to_delete.filter(was_accepted),
        changed_claims.filter(is_accepted),
        changed_claims.filter(~is_accepted),
    )

    partitions = get_candidate_partitions(LEDGER, rows_to_delete)
    transaction.replace(
        LEDGER, change.removed.select("id"), change.admitted, partitions
    )
    rejected_ids_to_delete = rows_to_delete.filter(~was_accepted).select("id")
    transaction.replace(
        REFUSED_CLAIMS, rejected_ids_to_delete, change.refused, partitions
    )
    return change


def replace_claims(
    transaction: Transaction,
    removed_claims: DataFrame,
    new_claims: DataFrame,
    stored_copies_stay: bool,
) -> LedgerChange:
    """Delete `removed_claims`, insert `new_claims`, and resolve conflicts on the affected keys.

    `removed_claims` must be rows from `read_current_claims`.
    """
    claims = union_by_name(
        [_find_competing_claims(transaction, removed_claims, new_claims), new_claims]
    )
    return _resolve_claims(transaction, claims, removed_claims, stored_copies_stay)


def refuse_stored_copies(transaction: Transaction) -> None:
    """Deduplicate the ledger, moving every row that loses its key conflict to `REFUSED_CLAIMS`."""
    empty_claims = read_current_claims(transaction, ())
    _resolve_claims(
        transaction,
        read_current_claims(transaction),
        empty_claims,
        stored_copies_stay=False,
    )
