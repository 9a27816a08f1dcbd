"""Run all feed loads concurrently against the same books."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillbook.books.snapshot import Snapshot
from tillbook.books.store import Books
from tillbook.books.transaction import Transaction
from tillbook.functions.columns import fill_null
from tillbook.loaders import financial, inventory
from tillbook.loaders.inbound import apply_inbound_batch
from tillbook.loaders.opening import open_books
from tillbook.loaders.settlements import apply_settlement_batch
from tillbook.plans.profit import monthly_pl
from tillbook.schemas import (
    EXPENSES,
    FINANCIAL_FEED,
    INBOUND_FEED,
    INVENTORY_FEED,
    SKU_COSTS,
)
from tillbook.sources.tables import FolderLike, TableFolder, open_folder
from tillbook.streaming.holding import GAP_SECONDS
from tillbook.streaming.pulls import build_ledger_pull_buffer
from tillbook.streaming.runner import FILES_PER_BATCH, await_streams, start_stream
from tillbook.vocabulary import FINAL_SHIPMENT_STATUSES, TRACKED_SHIPMENT_STATUSES

TABLES = tuple(
    dict.fromkeys((*financial.TABLES, *inventory.TABLES, SKU_COSTS, EXPENSES))
)


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval for each stream. Spark fires a daily trigger at midnight UTC.

    If `pull_gap_seconds` is set, a settlement pull is buffered until it has received no new page
    for that long.
    """

    financial: str | None = "1 minute"
    inventory: str | None = "1 minute"
    inbound: str | None = "6 minutes"
    flush: str | None = "1 day"
    pull_gap_seconds: float | None = GAP_SECONDS


CATCH_UP_TRIGGERS = TriggerConfig(None, None, None, None, None)


def _start_financial_stream(
    books: Books, inputs: TableFolder, triggers: TriggerConfig
) -> StreamingQuery:
    """Start the settlement stream.

    All available pages are read in one batch, because a load skips groups closed by an earlier one.
    """
    if triggers.pull_gap_seconds:
        return build_ledger_pull_buffer(triggers.pull_gap_seconds).start(
            books, inputs, None, triggers.financial
        )
    pages = inputs.read_stream(FINANCIAL_FEED, files_per_batch=None)
    return start_stream(
        books, "live_financial", pages, apply_settlement_batch, triggers.financial
    )


def start_live_loads(
    books: Books,
    inputs: TableFolder,
    triggers: TriggerConfig,
    files_per_batch: int = FILES_PER_BATCH,
) -> list[StreamingQuery]:
    """Start the three intraday loads and the two nightly flushes.

    The loads share only the catalog and rejects tables, where inserts never conflict. Each flush
    writes the same tables as one intraday load, so a lock serializes the two.
    """
    inventory_polls = inputs.read_stream(INVENTORY_FEED, files_per_batch)
    shipments = inputs.read_stream(INBOUND_FEED, files_per_batch)
    is_final = fill_null(col("shipment_status").isin(*FINAL_SHIPMENT_STATUSES), False)
    load_inventory = inventory.apply_inventory_polls
    load_shipments = partial(apply_inbound_batch, statuses=TRACKED_SHIPMENT_STATUSES)

    def flush_inventory(transaction: Transaction, _: DataFrame) -> None:
        """Reprocess the full feed to pick up files that were corrected after they were read."""
        load_inventory(transaction, inputs.read(INVENTORY_FEED))

    start = partial(start_stream, books)
    active_shipments = shipments.filter(~is_final)
    final_shipments = shipments.filter(is_final)
    # This stream only triggers the flush, so read any backlog as a single batch.
    flush_trigger_stream = inputs.read_stream(INVENTORY_FEED, files_per_batch=None)
    inventory_lock, shipment_lock = Lock(), Lock()
    return [
        _start_financial_stream(books, inputs, triggers),
        start(
            "live_inventory",
            inventory_polls,
            load_inventory,
            triggers.inventory,
            inventory_lock,
        ),
        start(
            "live_inbound",
            active_shipments,
            load_shipments,
            triggers.inbound,
            shipment_lock,
        ),
        start(
            "flush_inventory",
            flush_trigger_stream,
            flush_inventory,
            triggers.flush,
            inventory_lock,
        ),
        start(
            "flush_inbound",
            final_shipments,
            load_shipments,
            triggers.flush,
            shipment_lock,
        ),
    ]


def keep_books_live(
    spark: SparkSession,
    inputs: FolderLike,
    *,
    books: str | None = None,
    forever: bool = False,
    files_per_batch: int = FILES_PER_BATCH,
    on_version: Callable[[Snapshot], None] | None = None,
) -> DataFrame:
    """Run the feed loads and flushes concurrently; return the monthly profit report when they stop.

    Other processes can read the books in the meantime and only see fully committed batches.

    Args:
        forever: keep running on the default triggers instead of stopping after the available files.
            Settlement pulls are then buffered until complete, as in `load_whole_pulls`.
        files_per_batch: limits the batch size for inventory and inbound polls; does not affect
            the results.
        on_version: called with the latest snapshot when the version changes, to refresh reports.
    """
    folder = open_folder(spark, inputs)
    store = open_books(folder, books, TABLES)
    last_notified_version = None

    def notify_on_new_version() -> None:
        nonlocal last_notified_version
        if on_version and (version := store.latest_version()) != last_notified_version:
            last_notified_version = version
            on_version(store.snapshot(version))

    triggers = TriggerConfig() if forever else CATCH_UP_TRIGGERS
    await_streams(
        start_live_loads(store, folder, triggers, files_per_batch),
        notify_on_new_version,
    )
    return monthly_pl(spark, store.snapshot())
