"""Insert placeholder rows so that every SKU referenced by the feeds exists in the catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, length, lit, when

from tillbook.books.transaction import Transaction
from tillbook.functions.text import is_valid_sku
from tillbook.loaders.opening import open_books
from tillbook.loaders.rejects import write_rejects, rejected
from tillbook.operators.merge import Stamp
from tillbook.operators.unions import union_by_name
from tillbook.schemas import (
    CATALOG,
    FINANCIAL_FEED,
    INBOUND_FEED,
    INVENTORY_FEED,
    MAX_SKU_LENGTH,
)
from tillbook.sources import financial_feed, inbound_feed
from tillbook.sources.tables import FolderLike, TableFolder, open_folder
from tillbook.storage.scratch import materialize
from tillbook.vocabulary import UNKNOWN_PLACEHOLDER

PLACEHOLDER_COLUMNS = ("vendor_name", "title", "description")
FEED_FLAGS = ("in_financial", "in_inventory", "in_inbound")


def add_placeholders(transaction: Transaction, skus: DataFrame) -> None:
    """Insert an `Unknown` catalog row for each missing `sku`. Existing rows are never updated."""
    unknown_columns = dict.fromkeys(PLACEHOLDER_COLUMNS, lit(UNKNOWN_PLACEHOLDER))
    blank_columns = {"vendor_description": lit("")}
    placeholders = (
        skus.select("sku")
        .distinct()
        .withColumns(unknown_columns | blank_columns | transaction.stamp.on_insert())
    )
    transaction.add_missing(CATALOG, placeholders)


def get_overlong_sku_rejects(skus: DataFrame) -> DataFrame:
    """Return reject records for SKUs that exceed the catalog's maximum length."""
    return rejected(
        skus,
        when(length("sku") > MAX_SKU_LENGTH, "sku_too_long"),
        target=CATALOG.name,
        origin=lit("feeds"),
        identity=["sku"],
        content=["sku"],
    )


def _collect_feed_skus(inputs: TableFolder) -> DataFrame:
    """Return the distinct non-empty SKUs across the three feeds, with a presence flag per feed."""
    inbound = inbound_feed.with_parsed_items(inputs.read(INBOUND_FEED))
    skus_per_feed = (
        financial_feed.extract_skus(inputs.read(FINANCIAL_FEED)),
        inputs.read(INVENTORY_FEED).select(col("seller_sku").alias("sku")),
        inbound_feed.explode_items(inbound).select("sku"),
    )
    tagged_skus = (
        skus.withColumn("feed", lit(flag))
        for skus, flag in zip(skus_per_feed, FEED_FLAGS, strict=True)
    )
    return (
        union_by_name(tagged_skus)
        .filter(col("sku") != "")
        .groupBy("sku")
        .agg(*(bool_or(col("feed") == flag).alias(flag) for flag in FEED_FLAGS))
    )


def ensure_skus(
    spark: SparkSession,
    inputs: FolderLike,
    *,
    books: str | None = None,
    stamp: Stamp | None = None
) -> DataFrame:
    """Insert a placeholder for every SKU that appears in a feed but not in the catalog.

    Returns the inserted rows, with flags for the feeds that reference each SKU.
    """
    folder = open_folder(spark, inputs)

    def insert_missing_skus(transaction: Transaction) -> DataFrame:
        missing_skus = materialize(
            _collect_feed_skus(folder).join(
                transaction.read(CATALOG), "sku", "left_anti"
            )
        )
        add_placeholders(transaction, missing_skus.filter(is_valid_sku("sku")))
        write_rejects(transaction, get_overlong_sku_rejects(missing_skus))
        return missing_skus

    update = open_books(folder, books, [CATALOG]).update(
        "ensure_skus", insert_missing_skus, stamp
    )
    inserted = update.after.read(CATALOG).join(update.result, "sku")
    return inserted.select("sku", *PLACEHOLDER_COLUMNS, *FEED_FLAGS)
