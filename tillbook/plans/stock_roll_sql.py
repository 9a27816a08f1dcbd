"""DuckDB SQL equivalent of the stock roll-forward."""

from tillbook.functions.ledger_sql import IS_REFUND, IS_SALE
from tillbook.sources.feeds_sql import INBOUND_ITEMS_CTE


def units_in_period_sql(
    units_col: str, table: str, time_col: str, condition: str = "true"
) -> str:
    return f"""(SELECT coalesce(sum({units_col}), 0)::BIGINT FROM {table} t
        WHERE t.sku = o.sku AND {time_col} >= period_start AND {time_col} < period_end AND {condition})"""


RECONCILE_STOCK = f"""
WITH {INBOUND_ITEMS_CTE},
receipts AS (
    SELECT sku, polled_at, sum(quantity_received) - lag(sum(quantity_received), 1, 0)
        OVER (PARTITION BY shipment_id, sku ORDER BY polled_at, record_id) AS units
    FROM records JOIN inbound_items USING (record_id)
    WHERE shipment_id IS NOT NULL AND sku IS NOT NULL AND quantity_received IS NOT NULL
    GROUP BY shipment_id, sku, polled_at, record_id
),
levels AS (
    SELECT sku, report_date, coalesce(sum(quantity), 0)::BIGINT AS units
    FROM (SELECT DISTINCT * FROM onhand_inventory_reports) GROUP BY ALL
),
periods AS (
    SELECT report_date AS period_start, lead(report_date) OVER (ORDER BY report_date) AS period_end
    FROM (SELECT DISTINCT report_date FROM levels WHERE report_date IS NOT NULL)
)
SELECT *, closing - (opening + received + refunded - sold) AS unexplained
FROM (
    SELECT o.sku, period_start, period_end, o.units AS opening,
        {units_in_period_sql("t.units", "receipts", "polled_at")} AS received,
        {units_in_period_sql("quantity", "financial_shipment_events", "posted_dt", IS_SALE)} AS sold,
        {units_in_period_sql("quantity", "financial_shipment_events", "posted_dt", IS_REFUND)} AS refunded,
        c.units AS closing
    FROM periods JOIN levels o ON o.report_date = period_start
    JOIN levels c ON c.report_date = period_end AND c.sku = o.sku
)
"""
