"""The data quality checks in DuckDB SQL."""

from tillbook.functions.ledger_sql import TOTAL_AMOUNT
from tillbook.plans.vendors_sql import FOLDED_VENDOR
from tillbook.schemas import AMOUNTS, CATALOG, SKU_PARTS
from tillbook.sources.feeds_sql import PAGES_CTE, UPLOAD_FIELDS_CTE, feed_time

CHECK_UPLOAD_FILES = f"""
WITH {UPLOAD_FIELDS_CTE}
SELECT file_name, file_kind, count(*) AS line_count, count(*) FILTER (l.skipped) AS skipped,
    count(*) FILTER (NOT l.skipped AND NOT l.usable) AS malformed,
    count(*) FILTER (l.usable) AS usable, count(DISTINCT f[1]) FILTER (l.usable) AS sku_count,
    min(line_id) FILTER (NOT l.skipped AND NOT l.usable) AS first_bad_line_id
FROM (FROM catalog_fields UNION ALL FROM cost_fields) l GROUP BY ALL
"""

CHECK_FEED_CONSTRAINTS = f"""
WITH {PAGES_CTE}
SELECT page_id, event_list, event_pos, item_pos, finding[1] AS field, finding[2] AS rule, group_id
FROM (
    SELECT items.*, unnest([
        ('order_id', 'required', order_id IS NULL),
        ('marketplace_name', 'required', marketplace_name IS NULL),
        ('seller_sku', 'required', i.seller_sku IS NULL),
        ('quantity', 'required', i.quantity IS NULL),
        ('order_id', 'too_long', length(order_id) > 50),
        ('marketplace_name', 'too_long', length(marketplace_name) > 50),
        ('seller_sku', 'too_long', length(i.seller_sku) > 20),
        ('quantity', 'negative', i.quantity < 0),
        ('posted_date', 'unreadable',
            posted_date IS NOT NULL AND {feed_time("posted_date")} IS NULL),
        ('seller_sku', 'unknown', i.seller_sku IS NOT NULL AND skus.sku IS NULL)
    ]) AS finding
    FROM items LEFT JOIN skus ON skus.sku = i.seller_sku
)
WHERE finding[3]
"""


def broken(table: str, rule: str, condition: str, *fields: str) -> list[str]:
    return [
        f"SELECT '{table}', '{field}', '{rule}', count(*) "
        f"FROM {table} WHERE {condition.format(field)}"
        for field in fields
    ]


def missing(table: str, *fields: str) -> list[str]:
    return broken(table, "required", "{} IS NULL", *fields)


def too_long(table: str, **max_lengths: int) -> list[str]:
    return [
        broken(table, "too_long", f"length({field}) > {limit}", field)[0]
        for field, limit in max_lengths.items()
    ]


def repeated(table: str, key: str) -> str:
    return f"""SELECT '{table}', '{key}', 'repeated', count(*) - count(DISTINCT ({key}))
        FROM (SELECT {key} FROM {table}) WHERE COLUMNS(*) IS NOT NULL"""


def primary_key_checks(table: str) -> list[str]:
    return [*missing(table, "id"), repeated(table, "id")]


def currency(table: str) -> list[str]:
    length_checks = broken(table, "wrong_length", "length({}) <> 3", "currency_code")
    return missing(table, "currency_code") + length_checks


GROUPS = "financial_event_groups"
LEDGER = "financial_shipment_events"
EXPENSE_EVENTS = "financial_expense_events"
IS_UNKNOWN_GROUP = "feg_id NOT IN (SELECT id FROM financial_event_groups)"
IS_UNKNOWN_SKU = "sku NOT IN (SELECT sku FROM skus)"
IS_UNKNOWN_VENDOR = f"""vendor_name IS NOT NULL
    AND {FOLDED_VENDOR} NOT IN (SELECT {FOLDED_VENDOR} FROM vendor_directory)"""
DUPLICATE_VENDORS_CHECK = f"""SELECT 'vendor_directory', 'vendor_name', 'repeated',
    count(*) - count(DISTINCT {FOLDED_VENDOR}) FROM vendor_directory"""

CONSTRAINT_VIOLATIONS = " UNION ALL ".join(
    [
        *missing(
            GROUPS, "processing_status", "event_start_dt", "beginning_balance", "total"
        ),
        *missing(GROUPS, "source_name", "ext_financial_event_group_id"),
        *(
            check
            for table in (GROUPS, LEDGER, EXPENSE_EVENTS, "expenses")
            for check in primary_key_checks(table)
        ),
        *(
            check
            for table in (GROUPS, LEDGER, EXPENSE_EVENTS)
            for check in currency(table)
        ),
        *(
            check
            for table in SKU_PARTS
            for check in broken(table.name, "unknown", IS_UNKNOWN_SKU, "sku")
        ),
        *(
            check
            for table in (CATALOG, *SKU_PARTS)
            for check in missing(table.name, "sku")
        ),
        *(repeated(table.name, "sku") for table in SKU_PARTS),
        repeated(GROUPS, "ext_financial_event_group_id"),
        *missing(
            LEDGER, "event_type", "source_order_id", "marketplace", "feg_id", "sku"
        ),
        *missing(LEDGER, "quantity", *AMOUNTS, "total"),
        *too_long(LEDGER, event_type=50, source_order_id=50, marketplace=50, sku=20),
        *broken(LEDGER, "negative", "{} < 0", "quantity"),
        *broken(LEDGER, "not_the_sum", f"total <> {TOTAL_AMOUNT}", "total"),
        *broken(LEDGER, "unknown", IS_UNKNOWN_GROUP, "feg_id"),
        *broken(LEDGER, "unknown", IS_UNKNOWN_SKU, "sku"),
        repeated(LEDGER, "posted_dt, event_type, source_order_id, sku"),
        *missing(EXPENSE_EVENTS, "feg_id", "expense_dt", "total"),
        *too_long(EXPENSE_EVENTS, type=50, description=150),
        *broken(EXPENSE_EVENTS, "unknown", IS_UNKNOWN_GROUP, "feg_id"),
        repeated(EXPENSE_EVENTS, "feg_id, expense_dt, type"),
        *missing("expenses", "source_name", "expense_datetime", "total"),
        *too_long("expenses", type=50, description=150),
        *too_long("catalog", sku=20, title=150, description=500),
        repeated("catalog", "sku"),
        *broken("catalog", "unknown", IS_UNKNOWN_VENDOR, "vendor_name"),
        *primary_key_checks("vendor_directory"),
        *too_long("vendor_directory", vendor_name=50, description=150),
        DUPLICATE_VENDORS_CHECK,
        *missing("sku_case_packs", "vendor_sku", "pack_size"),
        *broken("sku_case_packs", "negative", "{} < 0", "pack_size"),
        *missing("active_sources", "active"),
        *missing(
            "realtime_inventory", "source_name", "quantity_instock", "quantity_total"
        ),
        *broken(
            "realtime_inventory",
            "negative",
            "{} < 0",
            "quantity_instock",
            "quantity_total",
        ),
        *missing("sku_costs", "sku", "cost", "start_date"),
        *broken("sku_costs", "unknown", IS_UNKNOWN_SKU, "sku"),
        repeated("sku_costs", "sku, start_date"),
    ]
)

CHECK_BOOKS_CONSTRAINTS = f"""
WITH catalog AS (FROM skus),
sku_case_packs AS (SELECT sku, unnest(case_pack) FROM skus WHERE case_pack IS NOT NULL),
active_sources AS (SELECT sku, unnest(active_source) FROM skus WHERE active_source IS NOT NULL),
realtime_inventory AS (
    SELECT sku, unnest(realtime_inventory) FROM skus WHERE realtime_inventory IS NOT NULL
)
FROM ({CONSTRAINT_VIOLATIONS}) findings(table_name, field, rule, row_count) WHERE row_count > 0
"""
