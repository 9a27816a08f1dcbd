"""DuckDB SQL equivalents of the reconciliation reports."""

from tillbook.functions.ledger_sql import TOTAL_AMOUNT, IS_REFUND, IS_SALE
from tillbook.loaders.financial_sql import (
    build_loaded_books_cte,
    build_group_aggregate_sql,
)
from tillbook.schemas import AMOUNTS
from tillbook.sources.feeds_sql import ORDERS_CTE

RECONCILE_SETTLEMENTS = f"""
SELECT id AS feg_id, total AS stated_total, coalesce(e.amount, 0) AS event_total,
    coalesce(x.amount, 0) AS expense_total,
    total - beginning_balance - event_total - expense_total AS difference,
    coalesce(bad, 0) AS bad_total_events, difference = 0 AND bad_total_events = 0 AS balanced
FROM financial_event_groups
LEFT JOIN (
    SELECT feg_id, sum(total) AS amount, count(*) FILTER (total <> {TOTAL_AMOUNT}) AS bad
    FROM financial_shipment_events GROUP BY feg_id
) e ON e.feg_id = id
LEFT JOIN (
    SELECT feg_id, sum(total) AS amount FROM financial_expense_events GROUP BY feg_id
) x ON x.feg_id = id
"""


def table_diff_sql(
    old_table: str, new_table: str, key_cols: str, value_cols: str
) -> str:
    """Build a query for the keys whose rows differ between two tables, with both row lists."""
    subqueries = (
        f"(SELECT group_id, ({key_cols}) AS key, list(({value_cols})) AS {alias} FROM {table} GROUP BY ALL)"
        for alias, table in (("stored", old_table), ("fed", new_table))
    )
    return f"""FROM {" FULL JOIN ".join(subqueries)} USING (group_id, key)
        WHERE stored IS DISTINCT FROM fed AND group_id IN (SELECT group_id FROM loaded)"""


EVENT_VALUE_COLUMNS = ", ".join(
    ("posted_dt", "marketplace", "quantity", *AMOUNTS, "total")
)

RESTATED_CLOSED_GROUPS = f"""
WITH {build_loaded_books_cte(listed="g.processing_status = 'Closed'", skipped="false")},
changed_lines AS (
    {table_diff_sql("stored_events", "new_ledger", "source_order_id, event_type, sku", EVENT_VALUE_COLUMNS)}
),
changed_expenses AS (
    {table_diff_sql("stored_expenses", "new_expenses", "expense_dt, type", "description, total")}
)
FROM (
    SELECT group_id, {build_group_aggregate_sql("count(*) FILTER (stored IS NULL)", "changed_lines")} lines_added,
        {build_group_aggregate_sql("count(*) FILTER (fed IS NULL)", "changed_lines")} AS lines_withdrawn,
        {build_group_aggregate_sql("count(fed) FILTER (stored IS NOT NULL)", "changed_lines")} AS lines_restated,
        {build_group_aggregate_sql("count(*)", "changed_expenses")} AS expenses_changed,
        {build_group_aggregate_sql("sum(t.total)", "new_ledger")}
            - {build_group_aggregate_sql("sum(t.total)", "stored_events")} AS total_change,
        {build_group_aggregate_sql("sum(t.total)", "new_expenses")}
            - {build_group_aggregate_sql("sum(t.total)", "stored_expenses")} AS expense_change,
        if(action = 'replaced', g.total - s.total, 0) AS stated_total_change,
        CASE WHEN currency_count > 1 THEN 'mixed_currencies'
            WHEN h.processing_status IS NULL THEN 'missing_status'
            WHEN h.original_total.amount IS NULL THEN 'missing_total'
            WHEN h.original_total.currency IS NULL THEN 'missing_currency'
            WHEN h.beginning_balance.amount IS NULL THEN 'missing_balance' END AS quarantine
    FROM plan g JOIN stored_groups s USING (group_id) JOIN headers h USING (group_id)
    JOIN currencies USING (group_id)
)
WHERE lines_added + lines_withdrawn + lines_restated + expenses_changed > 0
    OR stated_total_change <> 0 OR quarantine IS NOT NULL
"""

MATCH_ORDERS_TO_SETTLEMENTS = f"""
WITH {ORDERS_CTE}
SELECT order_id, order_status, CASE WHEN readable THEN coalesce(units, 0) END AS ordered_units,
    coalesce(sold, 0) AS settled_units, coalesce(paid, 0) AS settled_total,
    CASE WHEN sold IS NULL THEN if(order_status = 'Shipped', 'unsettled', 'not_due')
        WHEN ordered_units IS NULL THEN 'unchecked'
        ELSE if(ordered_units = sold, 'settled', 'units_differ') END AS match_status
FROM last_orders LEFT JOIN order_units USING (order_id) LEFT JOIN (
    SELECT source_order_id AS order_id, sum(quantity)::BIGINT AS sold, sum(total) AS paid
    FROM financial_shipment_events WHERE {IS_SALE} GROUP BY ALL
) USING (order_id)
"""

MATCH_REFUNDS_TO_ORDERS = f"""
WITH sales AS (FROM financial_shipment_events WHERE {IS_SALE}),
refunds AS (
    SELECT *, sum(quantity) OVER (PARTITION BY source_order_id, sku) AS refunded
    FROM financial_shipment_events WHERE {IS_REFUND}
)
SELECT r.id, r.source_order_id, r.sku, s.id AS sale_id,
    (r.posted_dt::DATE - s.posted_dt::DATE)::INT AS days_after,
    refunded > (
        SELECT coalesce(sum(quantity), 0) FROM sales a
        WHERE a.source_order_id = r.source_order_id AND a.sku = r.sku
    ) AS over_refunded
FROM refunds r LEFT JOIN sales s
    ON s.source_order_id = r.source_order_id AND s.sku = r.sku AND s.posted_dt <= r.posted_dt
QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY s.posted_dt DESC, s.id DESC) = 1
"""
