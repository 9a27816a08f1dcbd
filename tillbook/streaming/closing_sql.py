"""DuckDB SQL for the sales days, assuming the ledger arrives in one batch with no late events."""

from tillbook.plans.sales_sql import SALES_PER_DAY

CLOSE_SALES_DAYS = f"""
SELECT posted,
    posted + INTERVAL 72 HOURS <= (SELECT max(posted_dt) FROM financial_shipment_events) AS closed,
    event_count, sales, event_count AS booked_count, sales AS booked_sales,
    0::BIGINT AS correction_count, 0::DECIMAL(38, 2) AS correction_sales
FROM ({SALES_PER_DAY}) WHERE posted IS NOT NULL
"""
