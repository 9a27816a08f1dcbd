"""Tests that streams match batch results regardless of input order, batching and restarts."""

import random

import pytest
from tests.rows import EMPTY_TABLES, page, sale, shipment_record, stock_record
from tests.support import write_tables
from tillbook import schemas
from tillbook.loaders.inventory import load_active_sources
from tillbook.streaming.feeds import (
    stream_financial_events,
    stream_inbound,
    stream_inventory,
)
from tillbook.streaming.live import keep_books_live
from tillbook.streaming.totals import (
    stream_daily_sales,
    stream_order_status,
    stream_sku_margins,
)


def split_randomly(rows, num_splits):
    shuffled = random.Random(11).sample(rows, len(rows))
    return [shuffled[index::num_splits] for index in range(num_splits)]


def test_concurrent_streams_commit_batches_atomically_to_shared_tables(
    spark, tmp_path, books_folder
):
    write_tables(
        tmp_path,
        {table: () for table in EMPTY_TABLES if table not in schemas.INPUT_TABLES},
    )
    for record_id, poll_date, status in (
        (1, "2025-07-09", "CLOSED"),
        (2, "2025-07-01", "SHIPPED"),
    ):
        feeds = {
            schemas.FINANCIAL_FEED: [
                page(record_id, "g1", sale("o1", f"N{record_id}", 5), status="Closed")
            ],
            schemas.INVENTORY_FEED: [
                stock_record(record_id, poll_date, f"N{record_id}", 3)
            ],
            schemas.INBOUND_FEED: [
                shipment_record(record_id, poll_date, status, f"N{record_id}")
            ],
        }
        write_tables(tmp_path, feeds)

    snapshots = []
    keep_books_live(
        spark,
        tmp_path,
        books=books_folder,
        files_per_batch=1,
        on_version=snapshots.append,
    )

    def collect_skus(snapshot, table):
        return sorted(sku for (sku,) in snapshot.read(table).select("sku").collect())

    target_tables = (
        schemas.LEDGER,
        schemas.STOCK,
        schemas.ACTIVE_SOURCES,
        schemas.INBOUND_ITEMS,
    )
    assert len(snapshots) > 2
    for snapshot in snapshots:
        catalog_skus = collect_skus(snapshot, schemas.CATALOG)
        assert catalog_skus == sorted(
            {sku for table in target_tables for sku in collect_skus(snapshot, table)}
        )
    assert all(
        collect_skus(snapshots[-1], table) == ["N1", "N2"] for table in target_tables
    )
    assert (
        snapshots[-1].read(schemas.INBOUND_SHIPMENTS).first().condition_name == "CLOSED"
    )
