"""Purchasing reports in DuckDB SQL."""

from tillbook.functions.ledger_sql import (
    TOTAL_AMOUNT,
    NET_UNITS,
    cost_as_of_sql,
    join_costs_sql,
)

IS_RECENT = "posted_dt > TIMESTAMP '2025-06-30 12:00:00' - INTERVAL 180 DAY"
METRIC_COLUMNS = "order_count, unit_count, product_sales, selling_fees, fba_fees, cogs, contrib_margin"


def metrics_with_stock_sql(group_keys: str) -> str:
    return f"""(
    SELECT f.*, coalesce(source_name, 'N/A') AS source_name,
        coalesce(condition_name, 'N/A') AS condition_name, coalesce(quantity, 0) AS quantity
    FROM (
        SELECT {group_keys}, min(posted_dt) AS oldest_order,
            count(DISTINCT source_order_id) AS order_count, sum({NET_UNITS})::BIGINT AS unit_count,
            sum(product_charges) AS product_sales,
            sum({TOTAL_AMOUNT} - product_charges - fba_fees) AS selling_fees,
            sum(fba_fees) AS fba_fees, sum(cogs) AS cogs,
            sum({TOTAL_AMOUNT} + cogs) AS contrib_margin
        FROM {join_costs_sql()} WHERE {IS_RECENT} GROUP BY {group_keys}
    ) f LEFT JOIN (
        SELECT DISTINCT sku, coalesce(source_name, 'N/A') AS source_name,
            coalesce(condition_name, 'N/A') AS condition_name, coalesce(quantity, 0) AS quantity
        FROM onhand_inventory_reports
        WHERE report_date = (SELECT max(report_date) FROM onhand_inventory_reports)
    ) USING (sku)
)"""


SKU_PL_180D = f"""
SELECT sku, source_name, condition_name, quantity, true AS is_active, oldest_order,
    7 * unit_count / nullif(least(180, DATE '2025-06-30' - oldest_order::DATE), 0)
        AS weekly_velocity,
    quantity / nullif(weekly_velocity, 0) AS woc, {METRIC_COLUMNS}
FROM {metrics_with_stock_sql("sku")}
WHERE sku IN (SELECT sku FROM skus WHERE active_source.active)
ORDER BY contrib_margin
"""

NEW_BUY = f"""
SELECT sku, cost, source_name, condition_name, quantity, quantity * cost::DECIMAL(38, 2) AS value,
    oldest_order, 7 * unit_count / 180 AS weekly_velocity,
    quantity / nullif(weekly_velocity, 0) AS woc, {METRIC_COLUMNS}
FROM {metrics_with_stock_sql("sku, cost")}
ORDER BY contrib_margin
"""

REORDER_PLAN = f"""
SELECT *, case_count * pack_size * {cost_as_of_sql("p.sku", "DATE '2025-06-30'")} AS order_value
FROM (
    SELECT sku, vendor_name, net_units, coalesce(realtime_inventory.quantity_total, 0) AS stock,
        ceil(net_units * 56 / 180)::BIGINT - stock AS needed_units,
        if(case_pack.pack_size >= 1, case_pack.pack_size, 1) AS pack_size,
        ceil(needed_units / pack_size)::BIGINT AS case_count
    FROM skus JOIN (
        SELECT sku, sum({NET_UNITS})::BIGINT AS net_units
        FROM financial_shipment_events WHERE {IS_RECENT} GROUP BY sku
    ) USING (sku)
    WHERE active_source.active
) p
WHERE net_units > 0 AND needed_units > 0
"""
