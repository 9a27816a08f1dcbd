"""Cost reports in DuckDB SQL."""

from tillbook.functions.ledger_sql import (
    STRICT_COST_JOIN_CONDITION,
    cost_as_of_sql,
    join_costs_sql,
)
from tillbook.loaders.costs_sql import LOAD_SKU_COSTS

EVENTS_WITHOUT_COST = f"""(
    FROM financial_shipment_events e WHERE NOT EXISTS (FROM sku_costs c WHERE {STRICT_COST_JOIN_CONDITION})
)"""

COST_AT_ORDER = f"SELECT id, start_date, sku, posted_dt, quantity, cost, cogs FROM {join_costs_sql()}"

ORDERS_WITHOUT_COST = (
    f"SELECT id, source_order_id, sku, posted_dt FROM {EVENTS_WITHOUT_COST}"
)

SKUS_WITHOUT_COST = f"SELECT DISTINCT sku FROM {EVENTS_WITHOUT_COST} ORDER BY sku"

INVENTORY_WITHOUT_COST = """
SELECT sku, realtime_inventory.quantity_total FROM skus
WHERE realtime_inventory.quantity_total > 0 AND sku NOT IN (SELECT sku FROM sku_costs)
ORDER BY sku
"""

MISSING_COST_CAUSES = f"""
SELECT month, cause, count(*) AS event_count, count(DISTINCT sku) AS sku_count,
    sum(product_charges) AS product_sales
FROM (
    SELECT *, strftime(posted_dt, '%Y-%m') AS month, CASE
        WHEN posted_dt IS NULL THEN 'undated'
        WHEN sku NOT IN (SELECT sku FROM sku_costs) THEN 'no_history'
        WHEN {cost_as_of_sql("u.sku", "u.posted_dt::DATE")} IS NOT NULL THEN 'boundary'
        WHEN posted_dt::DATE < (SELECT min(start_date) FROM sku_costs c WHERE c.sku = u.sku)
            THEN 'before_first'
        ELSE 'uncovered' END AS cause
    FROM {EVENTS_WITHOUT_COST} u
)
GROUP BY ALL
"""

AUDIT_COST_HISTORY = """
WITH reached AS (
    SELECT *, (
        SELECT max(coalesce(o.end_date, DATE '99999-01-01')) FROM sku_costs o
        WHERE o.sku = c.sku AND o.start_date < c.start_date
    ) AS reach
    FROM sku_costs c
)
SELECT sku, start_date, 'gap' AS problem, (start_date - reach - 1)::INT AS gap_days
FROM reached WHERE start_date - reach >= 2
UNION ALL SELECT sku, start_date, 'overlap', NULL FROM reached WHERE start_date <= reach
UNION ALL SELECT sku, start_date, 'inverted', NULL FROM sku_costs WHERE end_date < start_date
UNION ALL SELECT sku, max(start_date), 'no_open_row', NULL FROM sku_costs
GROUP BY sku HAVING count(end_date) = count(*)
"""

RESTATE_COGS = f"""
SELECT *, cogs_after - cogs_before AS cogs_change
FROM (
    SELECT strftime(posted_dt, '%Y-%m') AS month, sku,
        count(old_cogs) AS costed_before, count(new_cogs) AS costed_after,
        coalesce(sum(old_cogs), 0) AS cogs_before, coalesce(sum(new_cogs), 0) AS cogs_after
    FROM (
        SELECT posted_dt, sku, cogs AS old_cogs FROM {join_costs_sql()}
        UNION ALL BY NAME
        SELECT posted_dt, sku, cogs AS new_cogs FROM {join_costs_sql(costs=f"({LOAD_SKU_COSTS})")}
    )
    GROUP BY ALL
)
WHERE costed_before <> costed_after OR cogs_before <> cogs_after
"""
