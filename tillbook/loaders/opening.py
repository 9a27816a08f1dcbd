"""Initialize the table store by importing the opening tables as its first version."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillbook.books.snapshot import Snapshot
from tillbook.books.store import Books
from tillbook.books.transaction import Transaction
from tillbook.functions.ledger import group_month
from tillbook.operators.joins import lookup_join
from tillbook.operators.unions import union_by_name
from tillbook.schemas import (
    EXPENSE_EVENTS,
    EXPENSES,
    GROUPS,
    LEDGER,
    MONEY_TOTAL,
    ONHAND_REPORTS,
    SKU_COSTS,
    SKUS,
    STORED_TABLES,
    Table,
)
from tillbook.sources.tables import FolderLike, TableFolder, open_folder
from tillbook.storage.layout import Layout
from tillbook.storage.scratch import ScratchSpace

OPENING_JOB = "open_books"
NO_GROUP_MONTH = "none"


def _build_opening_rows(inputs: TableFolder, table: Table) -> DataFrame:
    """Read an input table and add the store's metadata columns. Events get their group's month."""
    df = inputs.read(table)
    if table.partition_by == "group_month":
        group_months = inputs.read(GROUPS).select(
            col("id").alias("feg_id"), group_month().alias("group_month")
        )
        df = lookup_join(df, group_months, ["feg_id"], "left", spread_by=["id"])
        df = df.fillna(NO_GROUP_MONTH, "group_month")
    existing_columns = set(df.columns)
    return df.select(
        "*",
        *(lit(None).alias(c) for c in table.book_columns if c not in existing_columns),
    )


def _import_opening_tables(
    transaction: Transaction, inputs: TableFolder, tables: list[Table]
) -> None:
    for table in tables:
        layout = Layout.for_rows(table, inputs.read(table))
        transaction.overwrite(table, _build_opening_rows(inputs, table), layout=layout)


def get_books(spark: SparkSession, location: str | None) -> Books:
    """Return the store at `location`, or if None a new one that lasts until the application ends."""
    return Books(spark, location or ScratchSpace(spark).path)


def open_books(
    inputs: TableFolder, location: str | None, required_tables: Iterable[Table]
) -> Books:
    """Open the store at `location`, importing any required tables that are missing."""

    def import_missing_tables(transaction: Transaction) -> None:
        missing_tables = [
            table for table in required_tables if not transaction.base.has(table)
        ]
        _import_opening_tables(transaction, inputs, missing_tables)

    books = get_books(inputs.spark, location)
    books.update(OPENING_JOB, import_missing_tables)
    return books


def create_empty_books(spark: SparkSession, location: str) -> Books:
    """Create empty tables for a seller with no history. Existing tables are left unchanged."""

    def create_missing_tables(transaction: Transaction) -> None:
        for table in STORED_TABLES:
            if not transaction.base.has(table):
                transaction.overwrite(table, transaction.base.read_folders(table, []))

    books = Books(spark, location)
    books.update(OPENING_JOB, create_missing_tables)
    return books


def describe_snapshot(snapshot: Snapshot) -> DataFrame:
    """Return row counts and total amounts for the main tables, by group month where applicable."""
    all_months = lit("all")
    null_amount = lit(None).cast(MONEY_TOTAL)
    month_and_amount = {
        GROUPS: (group_month(), "total"),
        LEDGER: (col("group_month"), "total"),
        EXPENSE_EVENTS: (col("group_month"), "total"),
        EXPENSES: (all_months, "total"),
        SKUS: (all_months, null_amount),
        SKU_COSTS: (all_months, "cost"),
    }
    summaries = (
        snapshot.read_all(table)
        .groupBy(lit(table.name).alias("table_name"), month.alias("month"))
        .agg(
            count("*").alias("row_count"),
            F.sum(amount).cast(MONEY_TOTAL).alias("amount"),
        )
        for table, (month, amount) in month_and_amount.items()
    )
    return union_by_name(summaries)


def publish_books_snapshot(
    spark: SparkSession, inputs: FolderLike, *, books: str | None = None
) -> DataFrame:
    """Publish the opening tables as a single version and return a summary of that snapshot.

    Republishing replaces the tables atomically. It raises ValueError if a loader has since
    modified the store, because the record of processed input would no longer match the tables.
    """
    folder = open_folder(spark, inputs)

    def publish_tables(transaction: Transaction) -> None:
        if transaction.base.manifest.job not in (None, OPENING_JOB):
            raise ValueError(
                f"{transaction.base.root} has been loaded into; use a new folder"
            )
        input_tables = [
            t for t in STORED_TABLES if t is not ONHAND_REPORTS or folder.has(t)
        ]
        _import_opening_tables(transaction, folder, input_tables)

    return describe_snapshot(
        get_books(spark, books).update(OPENING_JOB, publish_tables).after
    )
