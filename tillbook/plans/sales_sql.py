"""DuckDB SQL equivalents of the daily sales reports."""

from tillbook.functions.ledger_sql import GROSS_SALES

SALES_PER_DAY = f"""
SELECT posted_dt::DATE AS posted, count(*) AS event_count, sum({GROSS_SALES}) AS sales
FROM financial_shipment_events GROUP BY posted
"""

SALES_DAILY_ROLLING = f"""
SELECT posted, sales, sum(sales) OVER last_7 AS sum_7, avg(sales) OVER last_7 AS avg_7,
    sum(sales) OVER last_30 AS sum_30, avg(sales) OVER last_30 AS avg_30
FROM ({SALES_PER_DAY}) WHERE posted >= DATE '2025-05-31'
WINDOW last_7 AS (ORDER BY posted ROWS 6 PRECEDING), last_30 AS (ORDER BY posted ROWS 29 PRECEDING)
ORDER BY posted DESC
"""

TOP_SALES_DAYS = f"""
SELECT row_number() OVER (ORDER BY sales DESC, posted DESC NULLS LAST)::INT AS place, posted, sales
FROM ({SALES_PER_DAY}) ORDER BY place LIMIT 50
"""
