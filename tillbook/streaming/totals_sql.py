"""DuckDB SQL that computes the expected final streaming totals from the full tables."""

from tillbook.functions.ledger_sql import TOTAL_AMOUNT, join_costs_sql
from tillbook.plans.sales_sql import SALES_PER_DAY
from tillbook.sources.feeds_sql import ORDERS_CTE

STREAM_DAILY_SALES = f"FROM ({SALES_PER_DAY}) WHERE posted IS NOT NULL"

STREAM_SKU_MARGINS = f"""
SELECT strftime(posted_dt, '%Y-%m') AS month, sku, count(*) AS event_count,
    count(*) - count(goods) AS uncosted_count, coalesce(sum(goods), 0) AS cogs,
    coalesce(sum(income), 0) AS net_income
FROM financial_shipment_events LEFT JOIN (
    SELECT id, sum(cogs) AS goods, sum({TOTAL_AMOUNT} + cogs) AS income FROM {join_costs_sql()} GROUP BY id
) USING (id)
WHERE posted_dt IS NOT NULL GROUP BY ALL
"""

STREAM_ORDER_STATUS = f"""
WITH {ORDERS_CTE}
SELECT purchased_at::DATE AS purchase_day, order_status, count(*) AS order_count,
    coalesce(sum(order_total.amount), 0) AS order_value
FROM last_orders GROUP BY ALL
"""
