"""DuckDB SQL equivalents of the inventory loaders."""

from tillbook.sources.feeds_sql import STOCK_POLLS_CTE

MERGED_STOCK = f"""
WITH {STOCK_POLLS_CTE}
SELECT sku, unnest(coalesce(polled, realtime_inventory)), last_polled_at,
    CASE WHEN realtime_inventory IS NULL THEN 'inserted'
        WHEN polled IS NOT NULL AND polled IS DISTINCT FROM realtime_inventory THEN 'updated'
        ELSE 'unchanged' END AS action
FROM skus FULL JOIN (
    SELECT sku, bool_or(stocked) AS ever_stocked, max(polled_at) AS last_polled_at, last(
        struct_pack(source_name := 'www.market.example', quantity_instock := quantity_instock,
            quantity_total := quantity_total, instock_date := instock_date)
        ORDER BY polled_at, record_id
    ) AS polled
    FROM polls GROUP BY sku
) USING (sku)
WHERE realtime_inventory IS NOT NULL OR ever_stocked
"""

LOAD_INVENTORY = f"SELECT * EXCLUDE (last_polled_at) FROM ({MERGED_STOCK})"

LOAD_ACTIVE_SOURCES = f"""
WITH {STOCK_POLLS_CTE},
counted AS (
    FROM polls LEFT JOIN skus USING (sku)
    QUALIFY bool_or(stocked) OVER (PARTITION BY sku ORDER BY polled_at, record_id)
        OR active_source IS NOT NULL AND realtime_inventory IS NOT NULL
),
relisted AS (
    SELECT sku, last(asin ORDER BY polled_at, record_id) AS sku_source_id,
        'www.market.example' AS source_name, true AS active
    FROM counted GROUP BY sku
    HAVING bool_or(active_source.sku_source_id IS DISTINCT FROM asin
        OR active_source.source_name IS DISTINCT FROM 'www.market.example')
)
FROM relisted
UNION ALL
SELECT sku, unnest(active_source) FROM skus
WHERE active_source IS NOT NULL AND sku NOT IN (SELECT sku FROM relisted)
"""
