"""DuckDB SQL equivalent of the placeholder SKU load."""

from tillbook.sources.feeds_sql import INBOUND_ITEMS_CTE

ENSURE_SKUS = f"""
WITH {INBOUND_ITEMS_CTE},
mentions AS (
    SELECT unnest(e.item_list).seller_sku AS sku, 'financial' AS feed
    FROM (
        SELECT unnest(list_concat(shipment_events, refund_events, chargeback_events)) AS e
        FROM financial_feed
    )
    UNION SELECT unnest(e.item_list).seller_sku, 'financial'
    FROM (SELECT unnest(adjustment_events) AS e FROM financial_feed)
    UNION SELECT seller_sku, 'inventory' FROM inventory_feed
    UNION SELECT sku, 'inbound' FROM inbound_items
)
SELECT sku, 'Unknown' AS vendor_name, 'Unknown' AS title, 'Unknown' AS description,
    bool_or(feed = 'financial') AS in_financial, bool_or(feed = 'inventory') AS in_inventory,
    bool_or(feed = 'inbound') AS in_inbound
FROM mentions WHERE length(sku) BETWEEN 1 AND 20 AND sku NOT IN (SELECT sku FROM skus)
GROUP BY sku
"""
