"""Keep a validated ledger in sync with the latest marketplace pull of every settlement group.

Closed and unchanged groups are never skipped. After each batch, the ledger equals the result of one
forced load of all pages so far into the initial tables, regardless of page order, duplicates or
batch boundaries.
"""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.books.snapshot import Snapshot
from tillbook.books.store import Books
from tillbook.books.transaction import Transaction
from tillbook.functions.columns import fill_null
from tillbook.loaders import financial
from tillbook.loaders.claims import LedgerChange, refuse_stored_copies
from tillbook.loaders.feed_logs import get_updated_pulls, whole_pulls
from tillbook.loaders.opening import open_books
from tillbook.loaders.settlements import (
    LEDGER_OWNER,
    LedgerRules,
    plan_groups,
    replace_groups,
)
from tillbook.operators.claims import origin
from tillbook.operators.joins import lookup_join
from tillbook.operators.settlements import EVENT_UNIQUE_KEY, alias_group_id
from tillbook.schemas import (
    FINANCIAL_FEED,
    GROUPS,
    LATEST_PULLS,
    LEDGER,
    REFUSED_CLAIMS,
    Table,
)
from tillbook.sources.tables import FolderLike, TableFolder, open_folder
from tillbook.streaming.runner import FILES_PER_BATCH, await_streams, start_stream

CLAIM_RULES = LedgerRules(keeper="event_claims", stored_copies_stay=False)


def acquire_ledger_ownership(
    inputs: TableFolder,
    location: str | None,
    rules: LedgerRules,
    initialize: Callable[[Transaction], None],
    extra_tables: Iterable[Table] = (),
) -> Books:
    """Open the books with one stream as the sole ledger writer; run `initialize` on first use."""

    def register_owner(transaction: Transaction) -> None:
        if transaction.progress(LEDGER_OWNER) is not None:
            return rules.check_keeper(transaction)
        if not transaction.read(GROUPS).dropna(subset="pulled_at").isEmpty():
            raise ValueError(
                f"{transaction.base.root} has been loaded into; use a new folder"
            )
        transaction.record_progress(LEDGER_OWNER, rules.keeper)
        initialize(transaction)

    store = open_books(inputs, location, (*financial.TABLES, *extra_tables))
    store.update(f"open_{rules.keeper}", register_owner)
    return store


def follow_pulls(
    transaction: Transaction, batch: DataFrame, rules: LedgerRules
) -> LedgerChange:
    """Replace each group in the batch with its latest pull.

    If that pull is quarantined, the group reverts to its initial rows.
    """
    feed = whole_pulls(transaction, batch)
    pulls = get_updated_pulls(transaction, feed, LATEST_PULLS).drop("stored")
    plan = transaction.materialize(plan_groups(transaction, pulls, force=True))
    transaction.upsert(LATEST_PULLS, plan)
    return replace_groups(transaction, feed, plan, rules)


def get_event_key_owners(snapshot: Snapshot) -> DataFrame:
    """Return each event key in the ledger with its owner and its number of claims."""
    groups = alias_group_id(snapshot.read(GROUPS)).select(
        col("id").alias("feg_id"), "group_id"
    )
    owners = snapshot.read_all(LEDGER).filter(col("posted_dt").isNotNull())
    refused_counts = snapshot.read(REFUSED_CLAIMS).groupBy(*EVENT_UNIQUE_KEY).count()
    return (
        lookup_join(owners, groups, ["feg_id"], "left", spread_by=["id"])
        .join(refused_counts, list(EVENT_UNIQUE_KEY), "left")
        .select(
            *EVENT_UNIQUE_KEY,
            "group_id",
            origin().alias("origin"),
            "total",
            (fill_null("count", 0) + 1).alias("claim_count"),
        )
    )


def stream_event_claims(
    spark: SparkSession,
    inputs: FolderLike,
    *,
    books: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Deduplicate the ledger by event key as pulls arrive, and return each key's owner.

    Events from the initial ledger take precedence, ordered by id, followed by the feed group with
    the smallest id. Duplicate claims are stored in `refused_event_claims`. When a newer pull
    removes the owner, or the owner's pull is quarantined, the next claim is promoted to the ledger
    in the same version. Events with a null `posted_dt` stay in the ledger and are not deduplicated.
    """
    folder = open_folder(spark, inputs)
    pages = folder.read_stream(FINANCIAL_FEED, files_per_batch)
    store = acquire_ledger_ownership(folder, books, CLAIM_RULES, refuse_stored_copies)
    process_batch = partial(follow_pulls, rules=CLAIM_RULES)
    await_streams(
        [start_stream(store, CLAIM_RULES.keeper, pages, process_batch, every)]
    )
    return get_event_key_owners(store.snapshot())
