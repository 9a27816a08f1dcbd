"""Data quality checks for input before loading and for the accounting tables after loading."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from tillbook.functions.columns import sum_columns
from tillbook.functions.text import folded
from tillbook.functions.times import read_feed_time
from tillbook.operators.constraints import (
    FieldCheck,
    check_max_length,
    find_orphan_keys,
    check_exact_length,
    check_non_negative,
    check_allowed_values,
    find_duplicate_keys,
    required,
    find_violations,
)
from tillbook.operators.settlements import EVENT_UNIQUE_KEY
from tillbook.operators.unions import union_by_name
from tillbook.schemas import (
    ACTIVE_SOURCES,
    AMOUNTS,
    CASE_PACKS,
    CATALOG,
    EXPENSE_EVENTS,
    EXPENSES,
    FINANCIAL_FEED,
    GROUPS,
    INBOUND_ITEMS,
    INBOUND_QUANTITIES,
    INBOUND_SHIPMENTS,
    LEDGER,
    MAX_DESCRIPTION_LENGTH,
    MAX_NAME_LENGTH,
    MAX_SKU_LENGTH,
    MAX_TITLE_LENGTH,
    SKU_COSTS,
    STOCK,
    UPLOAD_LINES,
    VENDOR_DIRECTORY,
    Table,
)
from tillbook.sources.financial_feed import (
    ITEM_POSITION_COLUMNS,
    get_latest_pages,
    extract_skus,
    order_items,
)
from tillbook.sources.tables import TableSource, Tables, open_tables
from tillbook.sources.uploads import catalog_lines, cost_lines, is_valid_line

# For each table, its foreign key columns and the parent tables they reference.
FOREIGN_KEYS = {
    LEDGER: {"feg_id": GROUPS, "sku": CATALOG},
    EXPENSE_EVENTS: {"feg_id": GROUPS},
    CATALOG: {"vendor_name": VENDOR_DIRECTORY},
    INBOUND_ITEMS: {"ext_shipment_id": INBOUND_SHIPMENTS, "sku": CATALOG},
    **dict.fromkeys((SKU_COSTS, CASE_PACKS, ACTIVE_SOURCES, STOCK), {"sku": CATALOG}),
}

# The business key that must be unique in each table, in addition to its primary key.
BUSINESS_KEYS = {
    GROUPS: ("ext_financial_event_group_id",),
    LEDGER: EVENT_UNIQUE_KEY,
    EXPENSE_EVENTS: ("feg_id", "expense_dt", "type"),
    VENDOR_DIRECTORY: ("vendor_name",),
}

# Tables referenced by a label column, which is compared ignoring case and trailing spaces.
LABEL_KEYS = {VENDOR_DIRECTORY: "vendor_name"}

# Tables that exist only after their loader has run, or are kept outside the accounting tables.
OPTIONAL_TABLES = (INBOUND_SHIPMENTS, INBOUND_ITEMS, VENDOR_DIRECTORY)

CURRENCY_CODE_LENGTH = 3


def check_upload_files(spark: SparkSession, source: TableSource) -> DataFrame:
    """Count the skipped, malformed and usable lines of each catalog and cost file as a dry run."""
    lines_df = open_tables(spark, source).read(UPLOAD_LINES)
    return (
        union_by_name([catalog_lines(lines_df), cost_lines(lines_df)])
        .groupBy("file_name", "file_kind")
        .agg(
            count("*").alias("line_count"),
            count_if("skipped").alias("skipped"),
            count("fault").alias("malformed"),
            count_if(is_valid_line()).alias("usable"),
            count_distinct(when(is_valid_line(), col("sku"))).alias("sku_count"),
            F.min(when(col("fault").isNotNull(), col("line_id"))).alias(
                "first_bad_line_id"
            ),
        )
    )


def check_feed_constraints(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return one row per ledger constraint that a feed item violates, with the item's position."""
    tables = open_tables(spark, source)
    feed_df = tables.read(FINANCIAL_FEED)
    is_invalid_timestamp = (
        col("posted_date").isNotNull() & read_feed_time("posted_date").isNull()
    )
    checks = [
        *required("order_id", "marketplace_name", "seller_sku", "quantity"),
        *check_max_length(MAX_NAME_LENGTH, "order_id", "marketplace_name"),
        *check_max_length(MAX_SKU_LENGTH, "seller_sku"),
        *check_non_negative("quantity"),
        FieldCheck("posted_date", "unreadable", is_invalid_timestamp),
    ]
    orphan_keys = {
        "seller_sku": find_orphan_keys(
            extract_skus(feed_df), tables.read(CATALOG).select("sku")
        )
    }
    items_df = order_items(get_latest_pages(feed_df))
    violations_df = find_violations(
        items_df, [*ITEM_POSITION_COLUMNS, "group_id"], checks, orphan_keys
    )
    return violations_df.select(*ITEM_POSITION_COLUMNS, "field", "rule", "group_id")


def _build_row_checks() -> dict[Table, list[FieldCheck]]:
    """Return the row-level checks for each table. The caller adds primary key not-null checks."""
    name_cols = ("event_type", "source_order_id", "marketplace")
    stock_cols = ("quantity_instock", "quantity_total")
    label_checks = check_max_length(MAX_NAME_LENGTH, "type") + check_max_length(
        MAX_TITLE_LENGTH, "description"
    )
    currency_checks = required("currency_code") + check_exact_length(
        CURRENCY_CODE_LENGTH, "currency_code"
    )
    return {
        GROUPS: [
            *required(
                "source_name", "ext_financial_event_group_id", "processing_status"
            ),
            *required("event_start_dt", "beginning_balance", "total"),
            *currency_checks,
        ],
        LEDGER: [
            *required(*name_cols, "feg_id", "sku", "quantity", *AMOUNTS, "total"),
            *check_max_length(MAX_NAME_LENGTH, *name_cols),
            *check_max_length(MAX_SKU_LENGTH, "sku"),
            *check_non_negative("quantity"),
            *currency_checks,
            FieldCheck("total", "not_the_sum", col("total") != sum_columns(AMOUNTS)),
        ],
        EXPENSE_EVENTS: required("feg_id", "expense_dt", "total")
        + label_checks
        + currency_checks,
        EXPENSES: required("source_name", "expense_datetime", "total") + label_checks,
        CATALOG: [
            *check_max_length(MAX_SKU_LENGTH, "sku"),
            *check_max_length(MAX_TITLE_LENGTH, "title"),
            *check_max_length(MAX_DESCRIPTION_LENGTH, "description"),
        ],
        VENDOR_DIRECTORY: [
            *check_max_length(MAX_NAME_LENGTH, "vendor_name"),
            *check_max_length(MAX_TITLE_LENGTH, "description"),
        ],
        CASE_PACKS: required("vendor_sku", "pack_size")
        + check_non_negative("pack_size"),
        ACTIVE_SOURCES: required("active"),
        STOCK: required("source_name", *stock_cols) + check_non_negative(*stock_cols),
        SKU_COSTS: required("cost"),
        INBOUND_SHIPMENTS: required(*INBOUND_SHIPMENTS.value_columns),
        INBOUND_ITEMS: [
            *required(*INBOUND_QUANTITIES),
            *check_non_negative(*INBOUND_QUANTITIES),
            *check_max_length(MAX_SKU_LENGTH, "sku"),
        ],
    }


def _find_orphaned_references(
    tables: Tables, foreign_keys_df: DataFrame, parent_table: Table
) -> DataFrame:
    if label_col := LABEL_KEYS.get(parent_table):
        return find_orphan_keys(
            foreign_keys_df,
            tables.read(parent_table).select(label_col),
            compared_as=folded,
        )
    return find_orphan_keys(
        foreign_keys_df, tables.read(parent_table).select(*parent_table.key)
    )


def check_books_constraints(
    spark: SparkSession, source: TableSource, *, sources: Sequence[str] | None = None
) -> DataFrame:
    """Count the stored rows that violate the constraints of the accounting tables.

    Returns one row per table, field and rule, with the number of violating rows. For duplicate
    keys, only rows beyond the first are counted. If a list of sales `sources` is given, any other
    `source_name` is reported as unknown. If the vendor directory exists, its names must be unique
    and include every SKU's vendor, ignoring case and trailing spaces.
    """
    tables = open_tables(spark, source)
    violation_dfs = []
    missing_tables = [table for table in OPTIONAL_TABLES if not tables.has(table)]
    for table, checks in _build_row_checks().items():
        if table in missing_tables:
            continue
        table_df = tables.read(table)
        if sources and "source_name" in table.columns:
            checks += check_allowed_values(sources, "source_name")
        orphan_keys = {
            field: _find_orphaned_references(
                tables, table_df.select(field), parent_table
            )
            for field, parent_table in FOREIGN_KEYS.get(table, {}).items()
            if parent_table not in missing_tables
        }
        row_violations_df = find_violations(
            table_df, table.key, required(*table.key) + checks, orphan_keys
        )
        violation_dfs.append(
            row_violations_df.select(
                lit(table.name), "field", "rule", lit(1).cast("bigint")
            )
        )
        if label_col := LABEL_KEYS.get(table):
            table_df = table_df.withColumn(label_col, folded(label_col))
        for unique_key in filter(None, (table.key, BUSINESS_KEYS.get(table))):
            constraint_cols = map(lit, (table.name, ", ".join(unique_key), "repeated"))
            violation_dfs.append(
                find_duplicate_keys(table_df, unique_key).select(
                    *constraint_cols, col("count") - 1
                )
            )
    return (
        union_by_name(
            df.toDF("table_name", "field", "rule", "rows") for df in violation_dfs
        )
        .groupBy("table_name", "field", "rule")
        .agg(F.sum("rows").alias("row_count"))
    )
