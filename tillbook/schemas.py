"""Schema definitions for every table that the library reads or writes.

Timestamps are stored in UTC without a time zone, so no result depends on the session time zone.
Monetary amounts are exact decimals, and outgoing payments are negative.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

MONEY = "decimal(13,2)"
MONEY_TOTAL = "decimal(38,2)"
TIME = "timestamp_ntz"

# Maximum string lengths, in characters, accepted by the table store.
MAX_SKU_LENGTH = 20
MAX_NAME_LENGTH = 50
MAX_TITLE_LENGTH = 150
MAX_DESCRIPTION_LENGTH = 500

AMOUNTS = (
    "product_charges",
    "product_charges_tax",
    "shipping_charges",
    "shipping_charges_tax",
    "giftwrap_charges",
    "giftwrap_charges_tax",
    "marketplace_facilitator_tax",
    "promotional_rebates",
    "selling_fees",
    "fba_fees",
    "other_fees",
)

AUDIT_COLUMNS = {
    "creation_user": "string",
    "creation_date": TIME,
    "latest_user": "string",
    "latest_update": TIME,
}

# Spark can't prune Parquet row groups on a timestamp_ntz column, so the hour of a table's
# `dated_by` timestamp is also stored as an integer in this column.
ROW_HOUR = "row_hour"


def schema_ddl(columns: Mapping[str, str]) -> str:
    """Return the DDL string for a schema with the given column types."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def struct_ddl(**fields: str) -> str:
    """Return the DDL string for a struct with the given field types."""
    return f"struct<{schema_ddl(fields)}>"


def struct_array_ddl(**fields: str) -> str:
    """Return the DDL string for an array of structs with the given field types."""
    return f"array<{struct_ddl(**fields)}>"


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, schema and storage layout.

    Attributes:
        columns: the columns present regardless of where the table is stored.
        key: the primary key columns.
        book_columns: additional columns present only in the table store.
        partition_by: the expression by which the table is partitioned in the table store.
        slice_by: the column whose hash splits those partitions into sub-partitions.
        lookup_by: the lookup key used by batches; large tables are bucketed by it.
        dated_by: the timestamp column used for time-range reads.
        id_columns: surrogate key columns, each mapped to the table whose rows it identifies.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    book_columns: Mapping[str, str] = field(default_factory=dict)
    partition_by: str | None = None
    slice_by: str | None = None
    lookup_by: str | None = None
    dated_by: str | None = None
    id_columns: Mapping[str, str] = field(default_factory=dict)

    @property
    def is_by_day(self) -> bool:
        """Whether the table is partitioned by the date of `dated_by`."""
        return self.partition_by == f"date({self.dated_by})"

    @property
    def written_columns(self) -> dict[str, str]:
        """The columns that a job must provide when writing rows."""
        return {**self.columns, **self.book_columns}

    @property
    def all_columns(self) -> dict[str, str]:
        return self.written_columns | ({ROW_HOUR: "int"} if self.dated_by else {})

    @property
    def value_columns(self) -> list[str]:
        return [name for name in self.columns if name not in self.key]


def define_log_table(
    name: str, columns: Mapping[str, str], key: tuple[str, ...], time: str
) -> Table:
    """Define an append-only table partitioned by the date of the `time` column."""
    return Table(name, columns, key, partition_by=f"date({time})", dated_by=time)


# Stored tables

# Locates a group's rows from before its pull, by the pull timestamp and the store version then.
FALLBACK = {"fallback_at": TIME, "fallback_version": "bigint"}

GROUPS = Table(
    "financial_event_groups",
    {
        "id": "bigint",
        "source_name": "string",
        "ext_financial_event_group_id": "string",
        "fund_transfer_dt": TIME,
        "transfer_status": "string",
        "processing_status": "string",
        "event_start_dt": TIME,
        "event_end_dt": TIME,
        "trace_id": "string",
        "account_tail": "string",
        "beginning_balance": MONEY,
        "total": MONEY,
        "currency_code": "string",
    },
    key=("id",),
    book_columns={
        "pulled_at": TIME,
        "page_count": "bigint",
        **FALLBACK,
        **AUDIT_COLUMNS,
    },
    lookup_by="ext_financial_event_group_id",
    id_columns={"id": "financial_event_groups"},
)

LEDGER = Table(
    "financial_shipment_events",
    {
        "id": "bigint",
        "feg_id": "bigint",
        "event_type": "string",
        "posted_dt": TIME,
        "source_order_id": "string",
        "marketplace": "string",
        "sku": "string",
        "quantity": "int",
        **dict.fromkeys(AMOUNTS, MONEY),
        "total": MONEY,
        "currency_code": "string",
    },
    key=("id",),
    book_columns={"group_month": "string", "fed_by": "string", **AUDIT_COLUMNS},
    partition_by="group_month",
    slice_by="feg_id",
    dated_by="posted_dt",
    id_columns={"id": "financial_shipment_events", "feg_id": GROUPS.name},
)

EXPENSE_EVENTS = Table(
    "financial_expense_events",
    {
        "id": "bigint",
        "feg_id": "bigint",
        "expense_dt": TIME,
        "type": "string",
        "description": "string",
        "total": MONEY,
        "currency_code": "string",
    },
    key=("id",),
    book_columns={"group_month": "string", **AUDIT_COLUMNS},
    partition_by="group_month",
    slice_by="feg_id",
    id_columns={"id": "financial_expense_events", "feg_id": GROUPS.name},
)

EXPENSES = Table(
    "expenses",
    {
        "id": "bigint",
        "source_name": "string",
        "expense_datetime": TIME,
        "type": "string",
        "description": "string",
        "total": MONEY,
    },
    key=("id",),
    book_columns=AUDIT_COLUMNS,
    id_columns={"id": "expenses"},
)

SKU_COSTS = Table(
    "sku_costs",
    {"sku": "string", "cost": MONEY, "start_date": "date", "end_date": "date"},
    key=("sku", "start_date"),
    book_columns=AUDIT_COLUMNS,
    slice_by="sku",
)

ONHAND_REPORTS = Table(
    "onhand_inventory_reports",
    {
        "sku": "string",
        "report_date": "date",
        "source_name": "string",
        "condition_name": "string",
        "quantity": "int",
    },
)

# The catalog is stored as four tables because different jobs own its parts. `skus` joins them
# into a single view, with a null struct where a SKU has no matching row.

_CASE_PACK = {"vendor_sku": "string", "pack_size": "int"}
_ACTIVE_SOURCE = {
    "sku_source_id": "string",
    "source_name": "string",
    "active": "boolean",
}
_STOCK = {
    "source_name": "string",
    "quantity_instock": "int",
    "quantity_total": "int",
    "instock_date": "date",
}
_PRODUCT = {
    "sku": "string",
    "vendor_name": "string",
    "vendor_description": "string",
    "title": "string",
    "description": "string",
}


def _define_sku_table(
    name: str, columns: Mapping[str, str], book_columns: Mapping[str, str]
) -> Table:
    return Table(
        name, {"sku": "string", **columns}, ("sku",), book_columns, lookup_by="sku"
    )


CATALOG = _define_sku_table("catalog", _PRODUCT | AUDIT_COLUMNS, {})
CASE_PACKS = _define_sku_table("sku_case_packs", _CASE_PACK, AUDIT_COLUMNS)
ACTIVE_SOURCES = _define_sku_table("active_sources", _ACTIVE_SOURCE, AUDIT_COLUMNS)
STOCK = _define_sku_table("realtime_inventory", _STOCK, AUDIT_COLUMNS)

SKU_PARTS = {
    CASE_PACKS: "case_pack",
    ACTIVE_SOURCES: "active_source",
    STOCK: "realtime_inventory",
}

SKUS = Table(
    "skus",
    {
        **_PRODUCT,
        "case_pack": struct_ddl(**_CASE_PACK),
        "active_source": struct_ddl(**_ACTIVE_SOURCE),
        "realtime_inventory": struct_ddl(**_STOCK),
        **AUDIT_COLUMNS,
    },
    key=("sku",),
)

STORED_TABLES = (
    GROUPS,
    LEDGER,
    EXPENSE_EVENTS,
    EXPENSES,
    CATALOG,
    *SKU_PARTS,
    SKU_COSTS,
    ONHAND_REPORTS,
)

# Feeds and uploads

_PRICE = struct_ddl(amount=MONEY, currency="string")
_COMPONENTS = struct_array_ddl(type="string", amount=MONEY, currency="string")
_ORDER_EVENTS = struct_array_ddl(
    order_id="string",
    marketplace_name="string",
    posted_date="string",
    item_list=struct_array_ddl(
        seller_sku="string",
        quantity="int",
        charges=_COMPONENTS,
        fees=_COMPONENTS,
        promotions=_COMPONENTS,
        taxes_withheld=_COMPONENTS,
    ),
)

FINANCIAL_FEED = Table(
    "financial_feed",
    {
        "page_id": "bigint",
        "pulled_at": TIME,
        "group_id": "string",
        "processing_status": "string",
        "fund_transfer_status": "string",
        "fund_transfer_date": "string",
        "group_start": "string",
        "group_end": "string",
        "trace_id": "string",
        "account_tail": "string",
        "beginning_balance": _PRICE,
        "original_total": _PRICE,
        "shipment_events": _ORDER_EVENTS,
        "refund_events": _ORDER_EVENTS,
        "chargeback_events": _ORDER_EVENTS,
        "adjustment_events": struct_array_ddl(
            adjustment_type="string",
            posted_date="string",
            adjustment_amount=_PRICE,
            item_list=struct_array_ddl(
                seller_sku="string",
                quantity="int",
                per_unit_amount=_PRICE,
                total_amount=_PRICE,
            ),
        ),
        "service_fee_events": struct_array_ddl(fees=_COMPONENTS),
        "ad_payment_events": struct_array_ddl(
            posted_date="string",
            invoice_id="string",
            base_value=_PRICE,
            tax_value=_PRICE,
            transaction_value=_PRICE,
        ),
    },
)

INVENTORY_FEED = Table(
    "inventory_feed",
    {
        "record_id": "bigint",
        "polled_at": TIME,
        "seller_sku": "string",
        "asin": "string",
        "fnsku": "string",
        "item_condition": "string",
        "in_stock_supply_quantity": "int",
        "total_supply_quantity": "int",
        "earliest_availability": struct_ddl(
            timepoint_type="string", date_time="string"
        ),
    },
)

_INBOUND_HEADER = {
    "record_id": "bigint",
    "polled_at": TIME,
    "shipment_id": "string",
    "shipment_status": "string",
    "shipment_name": "string",
    "destination": "string",
}

INBOUND_FEED = Table("inbound_feed", {**_INBOUND_HEADER, "item_data": "string"})

ORDER_FEED = Table(
    "order_feed",
    {
        "record_id": "bigint",
        "polled_at": TIME,
        "order_id": "string",
        "purchase_date": "string",
        "last_update_date": "string",
        "order_status": "string",
        "order_type": "string",
        "fulfillment_channel": "string",
        "order_total": _PRICE,
        "items_xml": "string",
    },
)

UPLOAD_LINES = Table(
    "upload_lines",
    {
        "line_id": "bigint",
        "file_name": "string",
        "file_kind": "string",
        "loaded_at": TIME,
        "line_text": "string",
    },
)

INPUT_TABLES = (FINANCIAL_FEED, INVENTORY_FEED, INBOUND_FEED, ORDER_FEED, UPLOAD_LINES)

# Lookup tables maintained outside the table store

EXCHANGE_RATES = Table(
    "exchange_rates",
    {
        "rate_id": "bigint",
        "day": "date",
        "currency_code": "string",
        "rate": "decimal(12,6)",
    },
    key=("rate_id",),
)

VENDOR_DIRECTORY = Table(
    "vendor_directory",
    {"id": "bigint", "vendor_name": "string", "description": "string"},
    key=("id",),
)

LOOKUP_TABLES = (EXCHANGE_RATES, VENDOR_DIRECTORY)

# Tables that start empty and are populated by the loaders and streaming jobs

POLL_ORDER = ("polled_at", "record_id")
LOAD_ORDER = ("loaded_at", "line_id")
UPLOAD = ("file_kind", "file_name", "loaded_at")
INBOUND_QUANTITIES = ("quantity_shipped", "quantity_in_case", "quantity_received")

_POLL = struct_ddl(polled_at=TIME, record_id="bigint")

INBOUND_SHIPMENTS = Table(
    "inbound_shipments",
    {
        "ext_shipment_id": "string",
        "source_name": "string",
        "condition_name": "string",
        "ext_shipment_name": "string",
        "destination": "string",
    },
    key=("ext_shipment_id",),
    book_columns={
        "first_run": "int",
        "first_record_id": "bigint",
        "status_record_id": "bigint",
        "flushed_from": TIME,
        **AUDIT_COLUMNS,
    },
    lookup_by="ext_shipment_id",
)

INBOUND_ITEMS = Table(
    "inbound_shipment_items",
    {
        "ext_shipment_id": "string",
        "sku": "string",
        **dict.fromkeys(INBOUND_QUANTITIES, "int"),
    },
    key=("ext_shipment_id", "sku"),
    book_columns={
        "run": "int",
        "polled_at": TIME,
        "record_id": "bigint",
        "item_pos": "int",
        **AUDIT_COLUMNS,
    },
    lookup_by="ext_shipment_id",
)

INBOUND_POLL_LOG = define_log_table(
    "inbound_poll_log", INBOUND_FEED.columns, ("record_id",), "polled_at"
)
FINANCIAL_PAGE_LOG = define_log_table(
    "financial_page_log", FINANCIAL_FEED.columns, ("page_id",), "pulled_at"
)
UPLOAD_LINE_LOG = define_log_table(
    "upload_line_log", UPLOAD_LINES.columns, (*UPLOAD, "line_id"), "loaded_at"
)

# A SKU's cost history is derived from its opening costs and all uploaded cost changes.
OPENING_COSTS = Table("opening_costs", SKU_COSTS.columns, SKU_COSTS.key, AUDIT_COLUMNS)
COST_CHANGES = Table(
    "cost_changes",
    {
        "file_name": "string",
        "loaded_at": TIME,
        "sku": "string",
        "line_id": "bigint",
        "cost": MONEY,
        "start_date": "date",
    },
)

REFRESHED_FILES = Table(
    "refreshed_files",
    {"step": "string", "path": "string"},
    ("step", "path"),
    partition_by="step",
)

INVENTORY_POLLS = Table(
    "inventory_poll_summaries",
    {
        "sku": "string",
        "last_poll": _POLL,
        "asin": "string",
        "quantity_instock": "int",
        "quantity_total": "int",
        "instock_date": "date",
        "first_stocked_poll": _POLL,
        "last_other_listing_poll": _POLL,
        "established": "boolean",
    },
    key=("sku",),
    lookup_by="sku",
)

VENDORS = Table(
    "vendors",
    {"vendor_name": "string", "vendor_description": "string"},
    key=("vendor_name",),
    book_columns=AUDIT_COLUMNS,
)

REJECTS = Table(
    "rejects",
    {
        "target": "string",
        "origin": "string",
        "record": "string",
        "reason": "string",
        "content": "string",
    },
    key=("target", "origin", "record", "reason"),
    book_columns=AUDIT_COLUMNS,
)

APPLIED_UPLOADS = Table(
    "applied_uploads",
    {
        "file_kind": "string",
        "file_name": "string",
        "loaded_at": TIME,
        "line_count": "bigint",
        "skipped": "bigint",
        "rejected": "bigint",
    },
    key=UPLOAD,
    book_columns=AUDIT_COLUMNS,
)

PULLED_GROUPS = Table(
    "pulled_groups",
    {
        "group_id": "string",
        "pulled_at": TIME,
        "page_count": "bigint",
        "processing_status": "string",
        "event_start_dt": TIME,
        "total": MONEY,
        "quarantined": "boolean",
        "currencies": "array<string>",
    },
    key=("group_id",),
    lookup_by="group_id",
)

PULLED_EVENTS = Table(
    "pulled_shipment_events",
    {
        "group_id": "string",
        "source_order_id": "string",
        "event_type": "string",
        "sku": "string",
        "posted_dt": TIME,
        "marketplace": "string",
        "quantity": "bigint",
        **dict.fromkeys((*AMOUNTS, "total"), MONEY_TOTAL),
    },
    key=("group_id", "source_order_id", "event_type", "sku"),
    book_columns={"group_month": "string"},
    partition_by="group_month",
    slice_by="group_id",
)

PULLED_EXPENSES = Table(
    "pulled_expense_events",
    {
        "group_id": "string",
        "expense_dt": TIME,
        "type": "string",
        "description": "string",
        "entry_count": "bigint",
        "total": MONEY_TOTAL,
    },
    key=("group_id", "expense_dt", "type"),
    book_columns={"group_month": "string"},
    partition_by="group_month",
    slice_by="group_id",
)

DAILY_SALES = Table(
    "daily_sales",
    {"posted": "date", "event_count": "bigint", "sales": MONEY_TOTAL},
    ("posted",),
)

SKU_MARGINS = Table(
    "sku_margins",
    {
        "month": "string",
        "sku": "string",
        "event_count": "bigint",
        "uncosted_count": "bigint",
        "cogs": MONEY_TOTAL,
        "net_income": MONEY_TOTAL,
    },
    key=("month", "sku"),
    partition_by="month",
    lookup_by="sku",
)

UNCOSTED_ALERTS = Table(
    "uncosted_event_alerts",
    {"id": "bigint", "source_order_id": "string", "sku": "string", "posted_dt": TIME},
    key=("id",),
)

ORDER_STATES = Table(
    "order_states",
    {
        "order_id": "string",
        "polled_at": TIME,
        "record_id": "bigint",
        "purchase_day": "date",
        "order_status": "string",
        "amount": MONEY,
    },
    key=("order_id",),
    lookup_by="order_id",
)

ORDER_COUNTS = Table(
    "order_status_counts",
    {
        "purchase_day": "date",
        "order_status": "string",
        "order_count": "bigint",
        "order_value": MONEY_TOTAL,
    },
    key=("purchase_day", "order_status"),
)

# Rows excluded from the ledger because another row already has the same event key.
REFUSED_CLAIMS = replace(LEDGER, name="refused_event_claims")

# Each row stores, as a struct, one header, event or expense that a pull has replaced.
FALLBACK_ROWS = define_log_table(
    "fallback_rows",
    {"feg_id": "bigint", **FALLBACK}
    | {
        table.name: struct_ddl(**table.written_columns)
        for table in (GROUPS, LEDGER, EXPENSE_EVENTS)
    },
    ("feg_id", *FALLBACK),
    "fallback_at",
)

_PULL = {"group_id": "string", "pulled_at": TIME, "page_count": "bigint"}

LATEST_PULLS = Table("latest_pulls", _PULL, ("group_id",), lookup_by="group_id")

HELD_PAGES = define_log_table(
    "held_pages",
    {**FINANCIAL_FEED.columns, "arrived_at": "timestamp"},
    ("page_id",),
    "pulled_at",
)
HELD_PULLS = Table(
    "held_pulls",
    {"group_id": "string", "pulled_at": TIME, "arrived_at": "timestamp"},
    key=("group_id", "pulled_at"),
)
HELD_LEDGER_PAGES = replace(HELD_PAGES, name="held_ledger_pages")
HELD_LEDGER_PULLS = replace(HELD_PULLS, name="held_ledger_pulls")

PULL_LINES = Table(
    "pull_lines",
    {"pulled_at": TIME, **PULLED_EVENTS.columns},
    key=("pulled_at", *PULLED_EVENTS.key),
    partition_by="date(pulled_at)",
    slice_by="group_id",
)

PULL_HISTORY = Table(
    "pull_history",
    {
        **_PULL,
        "line_count": "bigint",
        "event_total": MONEY_TOTAL,
        **dict.fromkeys(("added", "withdrawn", "restated"), "bigint"),
    },
    key=("group_id", "pulled_at"),
    lookup_by="group_id",
)

CLOSED_DAYS = replace(DAILY_SALES, name="closed_sales_days")
OPEN_DAYS = replace(DAILY_SALES, name="open_sales_days")

SALES_CORRECTIONS = Table(
    "sales_corrections",
    {"id": "bigint", "posted_dt": TIME, "sales": MONEY_TOTAL},
    key=("id",),
)

_REPORT_LINES = (
    "product_sales",
    "selling_fees",
    "cogs",
    "expenses",
    "sga",
    "net_income",
)

MONTHLY_REPORT = Table(
    "monthly_report",
    {
        "year": "string",
        "month": "string",
        "order_count": "bigint",
        "unit_count": "bigint",
        **dict.fromkeys(_REPORT_LINES, MONEY_TOTAL),
    },
    key=("year", "month"),
)
OPENING_REPORT = replace(MONTHLY_REPORT, name="opening_monthly_report")

# Snapshot of the SKU costs last applied to the report.
REPORTED_COSTS = Table("reported_costs", SKU_COSTS.columns, SKU_COSTS.key)

MONTHLY_ORDERS = Table(
    "monthly_orders",
    {"period": "date", "source_order_id": "string", "event_count": "bigint"},
    key=("period", "source_order_id"),
    partition_by="period",
    lookup_by="source_order_id",
)

_LINE = struct_ddl(loaded_at=TIME, line_id="bigint")

# The source catalog lines for each SKU's details and case pack.
DECIDING_LINES = Table(
    "deciding_catalog_lines",
    {"sku": "string", CATALOG.name: _LINE, CASE_PACKS.name: _LINE},
    key=("sku",),
    lookup_by="sku",
)

EXPENSE_SCHEDULE = Table(
    "expense_schedule",
    {
        "type": "string",
        "description": "string",
        "due_date": "date",
        "frequency": "string",
        "payment_count": "bigint",
        "status": "string",
        "expected_total": MONEY,
    },
    key=("type", "description", "due_date"),
    book_columns=AUDIT_COLUMNS,
)

ALL_TABLES = tuple(
    table for table in list(globals().values()) if isinstance(table, Table)
)
