"""Ledger exception reports in DuckDB SQL."""

from tillbook.functions.ledger_sql import IS_REFUND, IS_SALE

EVENT_LIST_SELECT = """
SELECT id, event_type, posted_dt, source_order_id, marketplace, sku, quantity, other_fees, total,
    currency_code
FROM financial_shipment_events
"""

CLAWBACKS = f"{EVENT_LIST_SELECT} WHERE event_type ILIKE '%clawback%'"

OTHER_EVENTS = f"{EVENT_LIST_SELECT} WHERE NOT ({IS_SALE} OR {IS_REFUND})"

FBA_FEE_OUTLIERS = f"""
WITH sales AS (
    SELECT *, (
        -sign(fba_fees) * (((200 * abs(fba_fees))::BIGINT + quantity) // (2 * quantity)) * 0.01
    )::DECIMAL(13, 2) AS unit_fee
    FROM financial_shipment_events WHERE {IS_SALE} AND quantity > 0
)
SELECT id, sku, unit_fee, usual_fee, -fba_fees - usual_fee::DECIMAL(38, 2) * quantity AS excess
FROM sales JOIN (
    SELECT sku, list(unit_fee ORDER BY unit_fee)[(count(*) + 1) // 2] AS usual_fee
    FROM sales GROUP BY sku HAVING count(*) >= 10
) USING (sku)
WHERE usual_fee > 0 AND unit_fee > 1.5 * usual_fee
"""
