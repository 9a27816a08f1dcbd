"""Tests that a small batch's reads and rewrites scale with batch size, not table size."""

import re
from pathlib import Path

import pytest

from tests.rows import cost, day, event, group, page, stock_record
from tests.support import corrupt_parquet_data
from tillbook import schemas
from tillbook.loaders import financial
from tillbook.loaders.costs import load_sku_costs
from tillbook.loaders.inventory import apply_inventory_polls
from tillbook.loaders.opening import open_books
from tillbook.plans.stock_roll import reconcile_stock
from tillbook.session import clone_session
from tillbook.sources.tables import BooksWithInputs, TableFolder

IN_STOCK_INVENTORY = {
    "source_name": "www.market.example",
    "quantity_instock": 1,
    "quantity_total": 1,
}
SKUS = [{"sku": f"S{n}", "realtime_inventory": IN_STOCK_INVENTORY} for n in range(2000)]


@pytest.fixture(scope="module")
def scaled(spark):
    """Return a session with tiny broadcast and partition sizes to simulate cluster-scale data."""
    size_configs = {
        "autoBroadcastJoinThreshold": "2k",
        "adaptive.advisoryPartitionSizeInBytes": "2k",
    }
    return clone_session(
        spark, {f"spark.sql.{name}": size for name, size in size_configs.items()}
    )


def count_rewritten_rows(before, after, table):
    return after.read_folders(
        table, set(after.folders(table)) - set(before.folders(table))
    ).count()


def test_stock_reconciliation_prunes_partitions_outside_its_period(
    spark, inputs, books_folder
):
    onhand_rows = [("A", day(f"2025-06-{n:02}"), "shop", "New", 20 - n) for n in (2, 9)]
    tables = {
        schemas.GROUPS: [
            group(1, "Open", "2025-06-01"),
            group(2, "Closed", "2025-01-01"),
        ],
        schemas.LEDGER: [
            event(1, "A", "2025-06-05"),
            event(2, "A", "2025-01-05", group=2),
        ],
        schemas.ONHAND_REPORTS: onhand_rows,
    }
    folder = TableFolder(spark, inputs(tables))
    snapshot = open_books(folder, books_folder, tables).snapshot()
    assert corrupt_parquet_data(
        Path(books_folder, schemas.LEDGER.name).glob("*/part=2025-01/*.parquet")
    )
    actual = reconcile_stock(spark, BooksWithInputs(snapshot, folder)).collect()
    assert actual and actual == reconcile_stock(spark, folder).collect()
