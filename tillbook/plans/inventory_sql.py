"""Inventory reports in DuckDB SQL."""

from tillbook.functions.ledger_sql import cost_as_of_sql
from tillbook.sources.feeds_sql import STOCK_POLLS_CTE

ONHAND_LATEST = """
FROM onhand_inventory_reports
WHERE report_date = (SELECT max(report_date) FROM onhand_inventory_reports)
"""

INVENTORY_VALUATION = f"""
SELECT coalesce(vendor_name, 'Unknown') AS vendor_name, count(*) AS sku_count,
    sum(stock.quantity_total)::BIGINT AS units,
    coalesce(sum(unit_cost * stock.quantity_total), 0) AS total_value,
    coalesce(sum(unit_cost * stock.quantity_instock), 0) AS instock_value,
    sum(if(unit_cost IS NULL, stock.quantity_total, 0))::BIGINT AS uncosted_units
FROM (
    SELECT vendor_name, realtime_inventory AS stock,
        {cost_as_of_sql("s.sku", "DATE '2025-06-30'")} AS unit_cost
    FROM skus s
)
WHERE stock.quantity_total > 0 GROUP BY ALL
"""

STOCKOUT_SPELLS = f"""
WITH {STOCK_POLLS_CTE},
kept AS (FROM polls QUALIFY record_id = max(record_id) OVER (PARTITION BY sku, polled_at)),
runs AS (
    SELECT *, lead(polled_at) OVER history AS next_poll,
        count(*) FILTER (quantity_instock > 0) OVER history AS run
    FROM kept WINDOW history AS (PARTITION BY sku ORDER BY polled_at)
)
SELECT sku, min(polled_at) AS started_at, last(next_poll ORDER BY polled_at) AS ended_at,
    date_sub('second', started_at, ended_at) AS duration_seconds, count(*) AS poll_count,
    bool_or(quantity_total > 0) AS had_supply
FROM runs WHERE quantity_instock = 0 GROUP BY sku, run
"""
