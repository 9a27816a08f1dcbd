"""Load inventory polls into the stock and active listings tables."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tillbook.books.store import Update
from tillbook.books.transaction import Transaction
from tillbook.loaders.opening import open_books
from tillbook.loaders.placeholders import add_placeholders
from tillbook.loaders.rejects import write_rejects, rejected
from tillbook.operators.inventory import (
    qualifying_listing_change,
    summarize_listings,
    merge_summary_columns,
    summarize_skus,
)
from tillbook.operators.merge import (
    Stamp,
    merge_action,
    classify_row_changes,
    utc_now,
    with_stored_row,
)
from tillbook.schemas import (
    ACTIVE_SOURCES,
    CATALOG,
    INVENTORY_FEED,
    INVENTORY_POLLS,
    STOCK,
    Table,
)
from tillbook.sources.inventory_feed import record_error, parse_stock_polls
from tillbook.sources.tables import FolderLike, open_folder
from tillbook.sources.windows import resolve_feed_window
from tillbook.vocabulary import SOURCE_NAME

TABLES = (CATALOG, STOCK, ACTIVE_SOURCES)


def _summarize_polled_skus(transaction: Transaction, feed: DataFrame) -> DataFrame:
    """Return each polled SKU's cumulative summary with its stored poll, stock and listing rows."""
    listings = transaction.materialize(summarize_listings(parse_stock_polls(feed)))
    skus = summarize_skus(listings)
    for table in (INVENTORY_POLLS, STOCK, ACTIVE_SOURCES):
        stored = transaction.matching(table, listings.select("sku"))
        skus = with_stored_row(skus, stored, ["sku"], table.name)
    stored_summary = col(INVENTORY_POLLS.name)
    has_stock_and_listing = (
        col(STOCK.name).isNotNull() & col(ACTIVE_SOURCES.name).isNotNull()
    )
    return skus.withColumns(
        merge_summary_columns(stored_summary)
        | {
            "established": coalesce(
                stored_summary["established"], has_stock_and_listing
            ),
            "source_name": lit(SOURCE_NAME),
        }
    )


def _with_active_flag(skus: DataFrame) -> DataFrame:
    """Add `active`: true if the listing changed (even if later reverted), else the stored value."""
    stored = col(ACTIVE_SOURCES.name)
    same_source = stored["source_name"] == SOURCE_NAME
    same_listing = same_source & stored["sku_source_id"].eqNullSafe(col("asin"))
    listing_change = qualifying_listing_change(struct(*INVENTORY_POLLS.columns))
    no_new_change = listing_change.eqNullSafe(
        qualifying_listing_change(col(INVENTORY_POLLS.name))
    )
    active = when(same_listing & no_new_change, stored["active"]).otherwise(True)
    return skus.withColumns({"sku_source_id": col("asin"), "active": active})


def _upsert_changed_rows(
    transaction: Transaction, table: Table, skus: DataFrame
) -> None:
    """Upsert rows that differ from their stored version, held in a struct named after the table."""
    changed = skus.withColumnRenamed(table.name, "stored").filter(
        merge_action(table.value_columns) != "unchanged"
    )
    if table.book_columns:
        changed = changed.withColumns(transaction.stamp.on_merge())
    transaction.upsert(table, changed)


def apply_inventory_polls(transaction: Transaction, feed: DataFrame) -> None:
    """Merge polls into the stock and listing tables.

    The marketplace also reports SKUs that were listed once and never stocked. They get a catalog
    placeholder, but no stock or listing row until they have stock.
    """
    rejects = rejected(
        feed,
        record_error(),
        target=STOCK.name,
        origin=lit(INVENTORY_FEED.name),
        identity=["record_id"],
        content=feed.columns,
    )
    write_rejects(transaction, rejects)

    skus = transaction.materialize(_summarize_polled_skus(transaction, feed))
    ever_stocked = col("first_stocked_poll").isNotNull()
    stocked_skus = skus.filter(ever_stocked | col(STOCK.name).isNotNull())
    listed_skus = skus.filter(ever_stocked | col("established"))
    _upsert_changed_rows(transaction, STOCK, stocked_skus)
    _upsert_changed_rows(transaction, ACTIVE_SOURCES, _with_active_flag(listed_skus))
    _upsert_changed_rows(transaction, INVENTORY_POLLS, skus)
    add_placeholders(transaction, skus)


def _run_load(
    spark: SparkSession,
    inputs: FolderLike,
    books: str | None,
    since: str | None,
    now: datetime | None,
    stamp: Stamp | None,
) -> Update:
    folder = open_folder(spark, inputs)
    feed = folder.read(INVENTORY_FEED)
    if since is not None:
        feed = feed.filter(
            resolve_feed_window(now or utc_now(), since).holds("polled_at")
        )
    apply_polls = partial(apply_inventory_polls, feed=feed)
    return open_books(folder, books, TABLES).update(
        "load_inventory", apply_polls, stamp
    )


def load_inventory(
    spark: SparkSession,
    inputs: FolderLike,
    *,
    books: str | None = None,
    since: str | None = None,
    now: datetime | None = None,
    stamp: Stamp | None = None,
) -> DataFrame:
    """Load inventory polls and return the stock table with the merge action for each SKU.

    Polls before `since`, a `YYYY-MM-DD` date, are ignored. Pass today's date for an incremental
    run, and a much earlier date or None for the nightly full refresh.
    """
    before, after = _run_load(spark, inputs, books, since, now, stamp).versions_of(
        STOCK
    )
    return classify_row_changes(before, after, STOCK.key, STOCK.value_columns)


def load_active_sources(
    spark: SparkSession,
    inputs: FolderLike,
    *,
    books: str | None = None,
    since: str | None = None,
    now: datetime | None = None,
    stamp: Stamp | None = None,
) -> DataFrame:
    """Load inventory polls and return each SKU's listing, reactivated if it changed."""
    return _run_load(spark, inputs, books, since, now, stamp).after.read(ACTIVE_SOURCES)
