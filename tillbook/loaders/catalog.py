"""Load catalog files into the catalog and case pack tables."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, struct, when

from tillbook import defaults
from tillbook.books.store import Update
from tillbook.books.transaction import Transaction
from tillbook.functions.columns import first_match, fill_null
from tillbook.functions.text import fully_matches, is_valid_sku
from tillbook.loaders.opening import open_books
from tillbook.loaders.rejects import write_rejects
from tillbook.loaders.uploads import (
    record_uploads,
    build_line_rejects,
    get_pending_lines,
)
from tillbook.operators.joins import lookup_join
from tillbook.operators.merge import (
    Stamp,
    get_changed_rows,
    classify_row_changes,
    with_stored_row,
)
from tillbook.operators.unions import union_by_name
from tillbook.schemas import (
    AUDIT_COLUMNS,
    CASE_PACKS,
    CATALOG,
    DECIDING_LINES,
    LOAD_ORDER,
    MAX_DESCRIPTION_LENGTH,
    MAX_SKU_LENGTH,
    MAX_TITLE_LENGTH,
    UPLOAD_LINES,
    VENDORS,
)
from tillbook.sources.tables import FolderLike, open_folder
from tillbook.sources.uploads import CATALOG_KIND, catalog_lines, is_valid_line

TABLES = (CATALOG, CASE_PACKS)
PRODUCT_VALUES = ("vendor_name", "title", "description")
PACK_VALUES = ("vendor_sku", "pack_size")


def add_vendors(transaction: Transaction, vendors: DataFrame) -> None:
    """Register vendors that have no SKU yet, so that catalog files can reference them."""
    transaction.add_missing(VENDORS, vendors.withColumns(transaction.stamp.on_insert()))


def _get_known_vendors(transaction: Transaction) -> DataFrame:
    all_vendors = union_by_name(
        transaction.read(table).select(*VENDORS.columns) for table in (CATALOG, VENDORS)
    )
    return all_vendors.groupBy("vendor_name").agg(
        F.max("vendor_description").alias("vendor_description"),
        lit(True).alias("known_vendor"),
    )


def _validate_lines(lines: DataFrame, vendors: DataFrame) -> DataFrame:
    """Parse and validate lines, setting `fault`, or `pack_fault` if only pack fields are invalid.

    Unknown vendors are rejected, since a misspelled name would split a vendor's SKUs in two.
    """
    line_error = first_match(
        {
            "bad_sku_length": ~is_valid_sku("sku"),
            "unknown_vendor": col("known_vendor").isNull(),
            "title_too_long": length("title") > MAX_TITLE_LENGTH,
            "description_too_long": length("description") > MAX_DESCRIPTION_LENGTH,
        }
    )
    pack_error = first_match(
        {
            "vendor_sku_too_long": length("vendor_sku") > MAX_SKU_LENGTH,
            "unreadable_pack_size": ~fully_matches("pack_text", "[0-9]{1,9}"),
        }
    )
    return (
        lookup_join(
            catalog_lines(lines),
            vendors,
            ["vendor_name"],
            "left",
            spread_by=["line_id"],
        )
        .withColumn("fault", when(is_valid_line(), line_error).otherwise(col("fault")))
        .withColumn("pack_fault", when(is_valid_line(), pack_error))
    )


def _get_latest_lines(transaction: Transaction, valid_lines: DataFrame) -> DataFrame:
    """Return each SKU's latest line per table, or null if `stored` shows it is already superseded."""
    has_pack = col("pack_text").isNotNull() & col("pack_fault").isNull()
    pack_size = col("pack_text").try_cast("int").alias("pack_size")
    candidates = {
        CATALOG.name: struct(*LOAD_ORDER, *PRODUCT_VALUES, "vendor_description"),
        CASE_PACKS.name: when(has_pack, struct(*LOAD_ORDER, "vendor_sku", pack_size)),
    }
    latest_lines = valid_lines.groupBy("sku").agg(
        *(F.max(line).alias(name) for name, line in candidates.items())
    )

    def null_if_stale(name: str) -> Column:
        is_newer = fill_null(_load_position(col(name)) > col("stored")[name], True)
        return when(is_newer, col(name))

    applied_positions = transaction.matching(DECIDING_LINES, valid_lines.select("sku"))
    joined = with_stored_row(latest_lines, applied_positions, ["sku"])
    return joined.withColumns({name: null_if_stale(name) for name in candidates})


def _load_position(line: Column) -> Column:
    """Return the line's position in the load order, or null if the line is null."""
    return when(
        line.isNotNull(), struct(*(line[name].alias(name) for name in LOAD_ORDER))
    )


def apply_catalog_lines(transaction: Transaction, lines: DataFrame) -> None:
    """Upsert SKUs from the pending catalog lines.

    Each SKU takes its latest valid line in load order, regardless of which run loads that line.
    """
    pending_lines = get_pending_lines(
        transaction.base, lines.filter(col("file_kind") == CATALOG_KIND)
    )
    validated_lines = transaction.materialize(
        _validate_lines(pending_lines, _get_known_vendors(transaction))
    )
    latest_lines = transaction.materialize(
        _get_latest_lines(transaction, validated_lines.filter(is_valid_line()))
    )
    load_positions = {}
    for table, compare_columns in (
        (CATALOG, PRODUCT_VALUES),
        (CASE_PACKS, PACK_VALUES),
    ):
        incoming = latest_lines.dropna(subset=table.name).select(
            "sku", f"{table.name}.*"
        )
        existing = transaction.matching(table, incoming.select("sku"))
        transaction.upsert(
            table,
            get_changed_rows(
                incoming, existing, ["sku"], compare_columns, transaction.stamp
            ),
        )
        load_positions[table.name] = coalesce(
            _load_position(col(table.name)), col("stored")[table.name]
        )
    transaction.upsert(DECIDING_LINES, latest_lines.withColumns(load_positions))

    pack_rejects = build_line_rejects(validated_lines, CASE_PACKS, "pack_fault")
    write_rejects(
        transaction, build_line_rejects(validated_lines, CATALOG), pack_rejects
    )
    record_uploads(transaction, validated_lines)


def _run_load(
    spark: SparkSession, inputs: FolderLike, books: str | None, stamp: Stamp | None
) -> Update:
    folder = open_folder(spark, inputs)
    load = partial(apply_catalog_lines, lines=folder.read(UPLOAD_LINES))
    return open_books(folder, books, TABLES).update("load_catalog", load, stamp)


def load_sku_catalog(
    spark: SparkSession,
    inputs: FolderLike,
    *,
    books: str | None = None,
    stamp: Stamp | None = None,
) -> DataFrame:
    """Load pending catalog files and return the catalog with each SKU's change type."""
    before, after = _run_load(spark, inputs, books, stamp).versions_of(CATALOG)
    return classify_row_changes(before, after, CATALOG.key, PRODUCT_VALUES)


def load_case_packs(
    spark: SparkSession,
    inputs: FolderLike,
    *,
    books: str | None = None,
    stamp: Stamp | None = None,
) -> DataFrame:
    """Load pending catalog files and return the case packs with each row's change type."""
    before, after = _run_load(spark, inputs, books, stamp).versions_of(CASE_PACKS)
    return classify_row_changes(before, after, CASE_PACKS.key, PACK_VALUES)


def stamp_catalog_audit(
    spark: SparkSession,
    inputs: FolderLike,
    *,
    books: str | None = None,
    stamp: Stamp | None = None,
) -> DataFrame:
    """Load pending catalog files and return each SKU's creation and last-update audit columns."""
    stamp = stamp or Stamp(defaults.CATALOG_LOAD_USER, defaults.CATALOG_LOAD_TIME)
    return (
        _run_load(spark, inputs, books, stamp)
        .after.read(CATALOG)
        .select("sku", *AUDIT_COLUMNS)
    )
