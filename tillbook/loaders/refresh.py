"""Run all loaders over the pending input files as a resumable pipeline."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillbook.books.store import Books
from tillbook.books.transaction import Transaction
from tillbook.loaders import catalog, costs, expenses, financial, inbound, inventory
from tillbook.loaders.opening import open_books
from tillbook.loaders.settlements import apply_settlement_batch
from tillbook.operators.merge import Stamp
from tillbook.plans.profit import monthly_pl
from tillbook.schemas import (
    FINANCIAL_FEED,
    INBOUND_FEED,
    INVENTORY_FEED,
    REFRESHED_FILES,
    UPLOAD_LINES,
    Table,
)
from tillbook.sources.tables import FolderLike, TableFolder, open_folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadStep:
    """A loader and its source table. The loader receives only files it has not yet processed."""

    name: str
    source: Table
    apply: Callable[[Transaction, DataFrame], object]


# Load the catalog first so the feeds can resolve its SKUs. Load costs after the feeds so they can
# resolve placeholder SKUs.
STEPS = (
    LoadStep("catalog", UPLOAD_LINES, catalog.apply_catalog_lines),
    LoadStep("financial", FINANCIAL_FEED, apply_settlement_batch),
    LoadStep("inventory", INVENTORY_FEED, inventory.apply_inventory_polls),
    LoadStep("inbound", INBOUND_FEED, inbound.apply_inbound_batch),
    LoadStep("closed_shipments", INBOUND_FEED, inbound.apply_final_batch),
    LoadStep("costs", UPLOAD_LINES, costs.apply_cost_lines),
    LoadStep("expenses", UPLOAD_LINES, expenses.apply_expense_lines),
)

TABLES = tuple(
    dict.fromkeys(
        table
        for loader in (financial, catalog, inventory, inbound, costs, expenses)
        for table in loader.TABLES
    )
)


def _run_step(step: LoadStep, inputs: TableFolder, transaction: Transaction) -> None:
    """Load the step's new files and mark them as processed in the same transaction."""
    processed_files = transaction.read(REFRESHED_FILES, [step.name])
    pending_files = inputs.files(step.source).join(processed_files, "path", "left_anti")
    paths = [path for (path,) in pending_files.collect()]
    log.info("%s: %d input files are waiting", step.name, len(paths))
    if paths:
        transaction.append(
            REFRESHED_FILES, pending_files.withColumn("step", lit(step.name))
        )
        step.apply(transaction, inputs.read_files(step.source, paths))


def run_steps(
    books: Books,
    inputs: TableFolder,
    steps: Sequence[LoadStep] = STEPS,
    stamp: Stamp | None = None,
) -> None:
    """Run the steps in order, committing each as a separate version."""
    for step in steps:
        books.update(f"refresh_{step.name}", partial(_run_step, step, inputs), stamp)


def refresh_books(
    spark: SparkSession,
    inputs: FolderLike,
    *,
    books: str | None = None,
    stamp: Stamp | None = None,
) -> DataFrame:
    """Run all loaders over pending feeds and uploads and return the updated monthly profit report.

    Rerunning after an interruption skips the completed loaders and resumes with the rest. Input
    files are assumed to be immutable: new data must arrive in new files.
    """
    folder = open_folder(spark, inputs)
    store = open_books(folder, books, TABLES)
    run_steps(store, folder, stamp=stamp)
    return monthly_pl(spark, store.snapshot())
