"""Tests that the incremental P&L report matches a full recompute and reads only affected data."""

from pathlib import Path

import pytest

from tests.rows import cost, event, group, page, sale, make_upload_rows
from tests.support import collect_as_dict, corrupt_parquet_data
from tillbook import schemas
from tillbook.loaders.costs import load_sku_costs
from tillbook.loaders.expenses import add_expenses
from tillbook.plans.profit import monthly_pl
from tillbook.streaming.profit import maintain_monthly_pl

INITIAL_TABLES = {
    schemas.SKUS: [{"sku": sku} for sku in "ABC"],
    schemas.SKU_COSTS: [cost(sku, 1, "1970-01-01") for sku in "AB"],
    schemas.GROUPS: [
        group(1, "Closed", "2025-05-01"),
        group(2, "Closed", "2025-01-01"),
    ],
    schemas.LEDGER: [
        event(1, "A", "2025-05-02", order="may", product_charges=100),
        event(2, "A", "2025-01-02", order="january", group=2, product_charges=50),
        event(3, "C", "2025-01-03", order="uncosted", group=2, product_charges=9),
    ],
}


@pytest.fixture
def arrive(spark, inputs, books_folder):
    inputs(INITIAL_TABLES)
    return lambda *pages: maintain_monthly_pl(
        spark, inputs({schemas.FINANCIAL_FEED: pages}), books=books_folder
    )


def test_batch_skips_unaffected_month_partitions(arrive, books_folder):
    arrive()
    for table in (schemas.LEDGER, schemas.MONTHLY_ORDERS):
        assert corrupt_parquet_data(
            Path(books_folder, table.name).glob("*/part=2025-01*/*.parquet")
        )
    report_df = arrive(page(1, "g1", sale("o", "A", 10), start="2025-05-01"))
    assert collect_as_dict(report_df, "month", "net_income") == {"01": 49, "07": 9}


def test_new_cost_skips_partitions_before_its_start_date(
    spark, arrive, inputs, books_folder
):
    arrive()
    assert corrupt_parquet_data(
        Path(books_folder, schemas.LEDGER.name).glob("*/part=2025-01*/*.parquet")
    )
    upload_rows = make_upload_rows("cost", "c.csv", "2025-07-02", "A,4,2025-03-01")
    load_sku_costs(
        spark, inputs({schemas.UPLOAD_LINES: upload_rows}), books=books_folder
    )
    assert collect_as_dict(arrive(), "month", "net_income") == {"01": 49, "05": 96}
