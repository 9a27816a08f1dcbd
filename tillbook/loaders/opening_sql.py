"""DuckDB SQL equivalent of the initial snapshot summary."""

PUBLISH_BOOKS_SNAPSHOT = """
WITH months AS (
    SELECT id AS feg_id, strftime(event_start_dt, '%Y-%m') AS month FROM financial_event_groups
)
SELECT table_name, coalesce(month, 'none') AS month, count(*) AS row_count, sum(total) AS amount
FROM (
    SELECT 'financial_event_groups' AS table_name, strftime(event_start_dt, '%Y-%m') AS month, total
    FROM financial_event_groups
    UNION ALL SELECT 'financial_shipment_events', month, total
    FROM financial_shipment_events LEFT JOIN months USING (feg_id)
    UNION ALL SELECT 'financial_expense_events', month, total
    FROM financial_expense_events LEFT JOIN months USING (feg_id)
    UNION ALL SELECT 'expenses', 'all', total FROM expenses
    UNION ALL SELECT 'skus', 'all', NULL FROM skus
    UNION ALL SELECT 'sku_costs', 'all', cost FROM sku_costs
)
GROUP BY ALL
"""
