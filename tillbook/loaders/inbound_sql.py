"""DuckDB SQL equivalents of the inbound loads, applying each line item's polls sequentially."""

from tillbook.sources.feeds_sql import INBOUND_ITEMS_CTE

IS_OPEN = """shipment_status IN
    ('WORKING', 'SHIPPED', 'IN_TRANSIT', 'DELIVERED', 'CHECKED_IN', 'RECEIVING')"""
IS_FINAL = "shipment_status IN ('CLOSED', 'DELETED')"

# Expressions for the number of the run that loads a record, or null if it isn't loaded.
DAYTIME_RUN = f"CASE WHEN {IS_OPEN} THEN 1 END"
DAYTIME_THEN_FLUSH = f"CASE WHEN {IS_OPEN} THEN 1 WHEN {IS_FINAL} THEN 2 END"
SINGLE_RUN = f"CASE WHEN {IS_OPEN} OR {IS_FINAL} THEN 1 END"


def build_loaded_records_sql(run_expr: str) -> str:
    return f"""(
    SELECT DISTINCT *, shipment_id AS ext_shipment_id, {run_expr} AS run FROM inbound_feed
    WHERE run IS NOT NULL AND shipment_id IS NOT NULL
        AND shipment_name IS NOT NULL AND destination IS NOT NULL
)"""


def build_current_shipments_sql(run_expr: str) -> str:
    return f"""(
    SELECT ext_shipment_id, 'www.market.example' AS source_name,
        arg_max(shipment_status, n) AS condition_name,
        arg_min(shipment_name, n) AS ext_shipment_name, arg_min(destination, n) AS destination,
        arg_min(polled_at, n) AS creation_date,
        arg_max(polled_at, n) FILTER (changed) AS latest_update
    FROM (
        SELECT *, row_number() OVER polls AS n,
            shipment_status IS DISTINCT FROM lag(shipment_status) OVER polls AS changed
        FROM {build_loaded_records_sql(run_expr)}
        WINDOW polls AS (PARTITION BY shipment_id ORDER BY run, polled_at, record_id)
    )
    GROUP BY ext_shipment_id
)"""


def build_current_lines_sql(run_expr: str) -> str:
    return f"""(
    WITH {INBOUND_ITEMS_CTE}
    SELECT ext_shipment_id, sku, unnest(list_reduce(polls,
        lambda held, poll: if(poll.quantity_received = held.quantity_received, held, poll)))
    FROM (
        SELECT ext_shipment_id, sku, list(
            struct_pack(quantity_shipped, quantity_in_case, quantity_received)
            ORDER BY run, polled_at, record_id, item_pos
        ) AS polls
        FROM {build_loaded_records_sql(run_expr)} JOIN inbound_items USING (record_id)
        WHERE sku IS NOT NULL
            AND quantity_shipped >= 0 AND quantity_in_case >= 0 AND quantity_received >= 0
        GROUP BY ext_shipment_id, sku
    )
)"""


def build_catalog_lines_sql(run_expr: str) -> str:
    return (
        f"(FROM {build_current_lines_sql(run_expr)} WHERE length(sku) BETWEEN 1 AND 20)"
    )


def build_shipment_summary_sql(run_expr: str) -> str:
    return f"""(
    SELECT ext_shipment_id, condition_name,
        coalesce(sum(quantity_received), 0)::BIGINT AS received,
        coalesce(sum(quantity_shipped), 0)::BIGINT AS shipped
    FROM {build_current_shipments_sql(run_expr)} LEFT JOIN {build_catalog_lines_sql(run_expr)} USING (ext_shipment_id) GROUP BY ALL
)"""


LOAD_INBOUND_SHIPMENTS = f"FROM {build_current_shipments_sql(DAYTIME_RUN)}"

LOAD_INBOUND_ITEMS = f"""
SELECT *, sku NOT IN (SELECT sku FROM skus) AS new_sku FROM {build_catalog_lines_sql(DAYTIME_RUN)}
"""

FLUSH_CLOSED_SHIPMENTS = f"""
SELECT ext_shipment_id, b.condition_name AS status_before, a.condition_name AS status_after,
    coalesce(b.received, 0) AS received_before, a.received AS received_after,
    a.shipped AS shipped_after
FROM {build_shipment_summary_sql(DAYTIME_THEN_FLUSH)} a
LEFT JOIN {build_shipment_summary_sql(DAYTIME_RUN)} b USING (ext_shipment_id)
WHERE a.condition_name IN ('CLOSED', 'DELETED')
"""
