"""Load inbound warehouse shipments and their line items from the polled feed."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tillbook.books.snapshot import Snapshot
from tillbook.books.store import Update
from tillbook.books.transaction import Transaction
from tillbook.functions.text import is_valid_sku
from tillbook.loaders.feed_logs import union_with_later_polls
from tillbook.loaders.opening import open_books
from tillbook.loaders.placeholders import add_placeholders, get_overlong_sku_rejects
from tillbook.loaders.rejects import write_rejects, rejected
from tillbook.operators.inbound import (
    DAYTIME_RUN,
    FLUSH_RUN,
    get_effective_items,
    get_effective_statuses,
    extract_item_polls,
)
from tillbook.operators.joins import lookup_join
from tillbook.operators.merge import (
    Stamp,
    get_changed_rows,
    merge_action,
    with_stored_row,
)
from tillbook.operators.unions import union_by_name
from tillbook.schemas import (
    CATALOG,
    INBOUND_FEED,
    INBOUND_ITEMS,
    INBOUND_POLL_LOG,
    INBOUND_QUANTITIES,
    INBOUND_SHIPMENTS,
    POLL_ORDER,
)
from tillbook.sources.inbound_feed import (
    is_loadable,
    item_error,
    explode_items,
    record_error,
    parse_shipment_polls,
)
from tillbook.sources.tables import FolderLike, open_folder
from tillbook.vocabulary import (
    FINAL_SHIPMENT_STATUSES,
    OPEN_SHIPMENT_STATUSES,
    SOURCE_NAME,
)

TABLES = (CATALOG,)
SHIPMENT = "ext_shipment_id"


def _run_number(is_flushed: Column) -> Column:
    return when(is_flushed, FLUSH_RUN).otherwise(DAYTIME_RUN)


def _distinct_shipment_ids(records: DataFrame) -> DataFrame:
    return records.select(col("shipment_id").alias(SHIPMENT)).distinct()


def _build_shipment_history(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Union feed records and stored shipments into one poll history.

    The `first` struct holds the values to use if that row is the shipment's earliest poll.
    """
    incoming_polls = records.withColumnsRenamed(
        {
            "shipment_id": SHIPMENT,
            "shipment_status": "condition_name",
            "shipment_name": "ext_shipment_name",
        }
    ).withColumns(
        {
            "first_run": col("run"),
            "creation_date": col("polled_at"),
            "first_record_id": col("record_id"),
            "flushed_from": when(col("run") == FLUSH_RUN, col("polled_at")),
        }
    )
    stored_polls = stored.withColumn(
        "run", _run_number(col("flushed_from").isNotNull())
    ).withColumnsRenamed(
        {"latest_update": "polled_at", "status_record_id": "record_id"}
    )
    first_poll = struct(
        "first_run",
        "creation_date",
        "first_record_id",
        "ext_shipment_name",
        "destination",
    )
    return union_by_name([incoming_polls, stored_polls]).select(
        SHIPMENT,
        "run",
        *POLL_ORDER,
        "condition_name",
        "flushed_from",
        first_poll.alias("first"),
    )


def _merge_shipments(transaction: Transaction, records: DataFrame) -> None:
    """Upsert shipments, keeping the first name and destination and the latest status change.

    Audit timestamps come from those two polls, so they reflect when the shipment itself changed.
    """
    shipment_ids = _distinct_shipment_ids(records)
    stored = transaction.matching(INBOUND_SHIPMENTS, shipment_ids).join(
        shipment_ids, SHIPMENT, "left_semi"
    )
    history = _build_shipment_history(records, stored)
    min_columns = ("first", "flushed_from")
    earliest_values = history.groupBy(SHIPMENT).agg(
        *(F.min(name).alias(name) for name in min_columns)
    )
    merged = (
        get_effective_statuses(history.drop(*min_columns))
        .join(earliest_values, SHIPMENT)
        .select(
            SHIPMENT,
            lit(SOURCE_NAME).alias("source_name"),
            "condition_name",
            col("polled_at").alias("latest_update"),
            col("record_id").alias("status_record_id"),
            "flushed_from",
            "first.*",
        )
    )
    audit_columns = transaction.stamp.on_merge()
    changed = (
        with_stored_row(merged, stored, [SHIPMENT])
        .filter(
            merge_action(["first_record_id", "status_record_id", "flushed_from"])
            != "unchanged"
        )
        .withColumns(
            {name: audit_columns[name] for name in ("creation_user", "latest_user")}
        )
    )
    transaction.upsert(INBOUND_SHIPMENTS, changed)


def _merge_items(
    transaction: Transaction, polls: DataFrame, shipment_ids: DataFrame
) -> None:
    """Upsert line items with the quantities of the last poll that changed the received quantity."""
    stored = transaction.matching(INBOUND_ITEMS, shipment_ids)
    stored = lookup_join(
        stored, shipment_ids, [SHIPMENT], "left_semi", spread_by=["sku"]
    )
    effective_items = get_effective_items(union_by_name([polls, stored]))
    compare_columns = ["run", "record_id", "item_pos"]
    changed = get_changed_rows(
        effective_items, stored, INBOUND_ITEMS.key, compare_columns, transaction.stamp
    )
    transaction.upsert(INBOUND_ITEMS, changed)


def _build_rejects(
    feed: DataFrame, records: DataFrame, catalog_skus_only: bool
) -> list[DataFrame]:
    origin = lit(INBOUND_FEED.name)
    return [
        rejected(
            feed,
            record_error(),
            target=INBOUND_SHIPMENTS.name,
            origin=origin,
            identity=["record_id"],
            content=feed.columns,
        ),
        rejected(
            records,
            when(col("shape") == "unreadable", "unreadable_items"),
            target=INBOUND_ITEMS.name,
            origin=origin,
            identity=["record_id"],
            content=["shipment_id", "item_data"],
        ),
        rejected(
            explode_items(records),
            item_error(catalog_skus_only),
            target=INBOUND_ITEMS.name,
            origin=origin,
            identity=["record_id", "item_pos"],
            content=["shipment_id", "sku", *INBOUND_QUANTITIES],
        ),
    ]


def _assign_runs(
    transaction: Transaction, feed: DataFrame, statuses: Sequence[str], flush: bool
) -> DataFrame:
    """Return the records to apply with their `run`. Previously flushed records still apply last."""
    has_status = col("shipment_status").isin(*statuses)
    if flush or not transaction.base.has(INBOUND_SHIPMENTS):
        return feed.filter(has_status).withColumn("run", _run_number(lit(flush)))
    stored = transaction.matching(INBOUND_SHIPMENTS, _distinct_shipment_ids(feed))
    flush_times = stored.select(
        col(SHIPMENT).alias("shipment_id"), "flushed_from"
    ).dropna()
    is_final = col("shipment_status").isin(*FINAL_SHIPMENT_STATUSES)
    return (
        lookup_join(feed, flush_times, ["shipment_id"], "left", spread_by=["record_id"])
        .withColumn("run", _run_number(is_final & col("flushed_from").isNotNull()))
        .filter(has_status | (col("run") == FLUSH_RUN))
    )


def apply_inbound_polls(
    transaction: Transaction,
    feed: DataFrame,
    statuses: Sequence[str] = OPEN_SHIPMENT_STATUSES,
    *,
    flush: bool = False,
    catalog_skus_only: bool = True,
) -> None:
    """Merge records with one of the given statuses into the shipment and item tables.

    Stored rows and incoming records are ordered together by poll time, so reprocessing old polls
    is idempotent. Records from a `flush` apply after all others, in this and later loads, regardless
    of their timestamp. Rows are never deleted. With `catalog_skus_only`, items whose SKU is empty
    or too long for the catalog are rejected.
    """
    selected_polls = _assign_runs(transaction, feed, statuses, flush)
    unparseable_item_data = when(col("shape") == "unreadable", col("item_data"))
    records = parse_shipment_polls(
        selected_polls, (*statuses, *FINAL_SHIPMENT_STATUSES)
    )
    records = transaction.materialize(
        records.withColumn("item_data", unparseable_item_data)
    )
    items = extract_item_polls(records, catalog_skus_only)
    _merge_items(transaction, items, _distinct_shipment_ids(records))
    _merge_shipments(transaction, records)
    add_placeholders(transaction, items.filter(is_valid_sku("sku")))
    write_rejects(
        transaction,
        *_build_rejects(feed, records, catalog_skus_only),
        get_overlong_sku_rejects(items),
    )


def apply_final_polls(transaction: Transaction, feed: DataFrame) -> None:
    """Merge the records of closed and deleted shipments, which take precedence over all others."""
    apply_inbound_polls(transaction, feed, FINAL_SHIPMENT_STATUSES, flush=True)


def apply_inbound_batch(
    transaction: Transaction,
    batch: DataFrame,
    statuses: Sequence[str] = OPEN_SHIPMENT_STATUSES,
    *,
    catalog_skus_only: bool = True,
) -> None:
    """Log and merge one batch of the feed, with the same result as merging all batches at once."""
    polls = union_with_later_polls(
        transaction, transaction.append_now(INBOUND_POLL_LOG, batch)
    )
    apply_inbound_polls(
        transaction, polls, statuses, catalog_skus_only=catalog_skus_only
    )


def apply_final_batch(transaction: Transaction, batch: DataFrame) -> None:
    """Flush the final-status polls of a batch already logged by `apply_inbound_batch`."""
    final_polls = batch.filter(col("shipment_status").isin(*FINAL_SHIPMENT_STATUSES))
    apply_final_polls(transaction, union_with_later_polls(transaction, final_polls))


def _run_load(
    spark: SparkSession,
    inputs: FolderLike,
    books: str | None,
    statuses: Sequence[str],
    stamp: Stamp | None,
) -> Update:
    folder = open_folder(spark, inputs)
    feed = folder.read(INBOUND_FEED)
    load = partial(apply_inbound_polls, feed=feed, statuses=statuses)
    return open_books(folder, books, TABLES).update("load_inbound", load, stamp)


def load_inbound_shipments(
    spark: SparkSession,
    inputs: FolderLike,
    *,
    books: str | None = None,
    statuses: Sequence[str] = OPEN_SHIPMENT_STATUSES,
    stamp: Stamp | None = None,
) -> DataFrame:
    """Load polls with one of the given statuses and return the shipment table."""
    update = _run_load(spark, inputs, books, statuses, stamp)
    shipments = update.after.read_all(INBOUND_SHIPMENTS)
    return shipments.select(
        *INBOUND_SHIPMENTS.columns, "creation_date", "latest_update"
    )


def load_inbound_items(
    spark: SparkSession,
    inputs: FolderLike,
    *,
    books: str | None = None,
    statuses: Sequence[str] = OPEN_SHIPMENT_STATUSES,
    stamp: Stamp | None = None,
) -> DataFrame:
    """Load polls with one of the given statuses and return the line items, flagging new SKUs.

    Items whose SKU isn't valid for the catalog are rejected.
    """
    update = _run_load(spark, inputs, books, statuses, stamp)
    existing_skus = update.before.read(CATALOG).select(
        "sku", lit(False).alias("new_sku")
    )
    items = lookup_join(
        update.after.read(INBOUND_ITEMS),
        existing_skus,
        ["sku"],
        "left",
        spread_by=[SHIPMENT],
    )
    return items.fillna(True, "new_sku")


def _summarize_shipments(snapshot: Snapshot, suffix: str) -> DataFrame:
    statuses = snapshot.read(INBOUND_SHIPMENTS).select(
        SHIPMENT, col("condition_name").alias(f"status_{suffix}")
    )
    quantities = (
        snapshot.read(INBOUND_ITEMS)
        .groupBy(SHIPMENT)
        .agg(
            F.sum("quantity_received").alias(f"received_{suffix}"),
            F.sum("quantity_shipped").alias(f"shipped_{suffix}"),
        )
    )
    return statuses.join(quantities, SHIPMENT, "left")


def flush_closed_shipments(
    spark: SparkSession,
    inputs: FolderLike,
    *,
    books: str | None = None,
    stamp: Stamp | None = None,
) -> DataFrame:
    """Merge closed and deleted shipments and their final received quantities into the inbound tables.

    Runs the daytime load first if it has never run. Returns each flushed shipment's
    status and quantities before and after the flush.
    """
    folder = open_folder(spark, inputs)
    feed = folder.read(INBOUND_FEED)
    store = open_books(folder, books, TABLES)
    if not store.snapshot().has(INBOUND_SHIPMENTS):
        store.update("load_inbound", partial(apply_inbound_polls, feed=feed), stamp)
    update = store.update("flush_inbound", partial(apply_final_polls, feed=feed), stamp)

    final_polls = feed.filter(is_loadable(FINAL_SHIPMENT_STATUSES))
    quantity_columns = ["received_before", "received_after", "shipped_after"]
    return (
        _distinct_shipment_ids(final_polls)
        .join(_summarize_shipments(update.before, "before"), SHIPMENT, "left")
        .join(_summarize_shipments(update.after, "after"), SHIPMENT, "left")
        .select(SHIPMENT, "status_before", "status_after", *quantity_columns)
        .fillna(0, quantity_columns)
    )
