"""Streaming jobs for the settlement, inventory and inbound feeds.

The final tables do not depend on record order, duplicates or batch boundaries.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillbook.books.transaction import Transaction
from tillbook.functions.ledger import group_month
from tillbook.loaders import inbound, inventory
from tillbook.loaders.feed_logs import get_updated_pulls, whole_pulls
from tillbook.loaders.opening import get_books, open_books
from tillbook.loaders.rejects import write_rejects, rejected
from tillbook.operators.joins import lookup_join
from tillbook.operators.settlements import (
    build_expense_rows,
    build_ledger_rows,
    has_mixed_currencies,
    with_group_totals,
)
from tillbook.operators.unions import union_by_name
from tillbook.schemas import (
    FINANCIAL_FEED,
    INBOUND_FEED,
    INBOUND_ITEMS,
    INBOUND_QUANTITIES,
    INBOUND_SHIPMENTS,
    INVENTORY_FEED,
    INVENTORY_POLLS,
    PULLED_EVENTS,
    PULLED_EXPENSES,
    PULLED_GROUPS,
    STOCK,
)
from tillbook.sources.financial_feed import PULL_KEY, get_pages_for_pulls
from tillbook.sources.tables import FolderLike, open_folder
from tillbook.storage.layout import get_candidate_partitions
from tillbook.streaming.runner import FILES_PER_BATCH, await_streams, start_stream
from tillbook.vocabulary import TRACKED_SHIPMENT_STATUSES


def mirror_pulls(transaction: Transaction, batch: DataFrame) -> None:
    """Replace each group's rows with those of its latest pull.

    A pull with mixed currencies is quarantined, leaving its group with no event or expense rows.
    """
    feed = whole_pulls(transaction, batch)
    pulls = transaction.materialize(
        get_updated_pulls(transaction, feed, PULLED_GROUPS)
        .withColumn("quarantined", has_mixed_currencies())
        .select(*PULLED_GROUPS.columns, "stored")
    )
    transaction.upsert(PULLED_GROUPS, pulls)

    replaced_groups = pulls.filter(col("stored").isNotNull())
    valid_pulls = pulls.filter(~col("quarantined"))
    partitions = get_candidate_partitions(
        PULLED_EVENTS, replaced_groups, group_month("stored.event_start_dt")
    )
    group_months = valid_pulls.select("group_id", group_month().alias("group_month"))
    pages = get_pages_for_pulls(feed, valid_pulls)
    rows_by_table = {
        PULLED_EVENTS: build_ledger_rows(pages),
        PULLED_EXPENSES: build_expense_rows(pages, valid_pulls),
    }
    for table, rows in rows_by_table.items():
        rows_with_month = lookup_join(
            rows, group_months, ["group_id"], spread_by=table.key
        )
        transaction.replace(
            table, replaced_groups.select("group_id"), rows_with_month, partitions
        )
    quarantined = rejected(
        pulls,
        when(col("quarantined"), "mixed_currencies"),
        target=PULLED_GROUPS.name,
        origin="group_id",
        identity=PULL_KEY,
        content=["currencies"],
    )
    write_rejects(transaction, quarantined)


def stream_financial_events(
    spark: SparkSession,
    inputs: FolderLike,
    *,
    books: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Mirror the latest marketplace pull of each settlement group and return the groups.

    Closed groups are not skipped and individual rows are not rejected, so the `pulled_*` tables are
    kept separate from the validated ledger that `keep_books_live` maintains.
    """
    pages = open_folder(spark, inputs).read_stream(FINANCIAL_FEED, files_per_batch)
    store = get_books(spark, books)
    await_streams([start_stream(store, "pulled_groups", pages, mirror_pulls, every)])

    tables = map(store.snapshot().read, (PULLED_GROUPS, PULLED_EVENTS, PULLED_EXPENSES))
    return with_group_totals(*tables, key="group_id").select(
        *PULL_KEY,
        "processing_status",
        "quarantined",
        "event_count",
        "event_total",
        "expense_total",
    )


def stream_inventory(
    spark: SparkSession,
    inputs: FolderLike,
    *,
    books: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update stock, listings and placeholder SKUs from inventory polls, and return the stock."""
    folder = open_folder(spark, inputs)
    polls = folder.read_stream(INVENTORY_FEED, files_per_batch)
    store = open_books(folder, books, inventory.TABLES)
    await_streams(
        [
            start_stream(
                store, "inventory", polls, inventory.apply_inventory_polls, every
            )
        ]
    )

    snapshot = store.snapshot()
    last_polls = snapshot.read(INVENTORY_POLLS).select(
        "sku", col("last_poll.polled_at").alias("last_polled_at")
    )
    return snapshot.read(STOCK).join(last_polls, "sku", "left")


def stream_inbound(
    spark: SparkSession,
    inputs: FolderLike,
    *,
    books: str | None = None,
    statuses: Sequence[str] = TRACKED_SHIPMENT_STATUSES,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update inbound shipments and their line items, and return each shipment with its lines."""
    folder = open_folder(spark, inputs)
    polls = folder.read_stream(INBOUND_FEED, files_per_batch)
    store = open_books(folder, books, inbound.TABLES)
    process_batch = partial(
        inbound.apply_inbound_batch, statuses=statuses, catalog_skus_only=False
    )
    await_streams([start_stream(store, "inbound", polls, process_batch, every)])

    snapshot = store.snapshot()
    join_key = INBOUND_SHIPMENTS.key
    shipments = snapshot.read(INBOUND_SHIPMENTS)
    items = snapshot.read(INBOUND_ITEMS)
    empty_shipments = shipments.join(
        items.select(*join_key).distinct(), list(join_key), "left_anti"
    )
    lines = union_by_name(
        [lookup_join(items, shipments, join_key, spread_by=["sku"]), empty_shipments]
    )
    return lines.select(
        *INBOUND_ITEMS.key, "condition_name", "destination", *INBOUND_QUANTITIES
    )
