"""DuckDB SQL equivalents of the catalog load outputs."""

from tillbook.sources.feeds_sql import UPLOAD_FIELDS_CTE

ACCEPTED_CTE = f"""{UPLOAD_FIELDS_CTE},
accepted AS (
    FROM catalog_fields
    WHERE usable AND length(f[1]) BETWEEN 1 AND 20 AND f[2] IN (SELECT vendor_name FROM skus)
        AND length(f[3]) <= 150 AND length(f[4]) <= 500
)"""

LOAD_SKU_CATALOG = f"""
WITH {ACCEPTED_CTE}
SELECT sku, coalesce(f[2], s.vendor_name) AS vendor_name, coalesce(f[3], s.title) AS title,
    coalesce(f[4], s.description) AS description,
    CASE WHEN s.sku IS NULL THEN 'inserted'
        WHEN f IS NOT NULL AND f[2:4] IS DISTINCT FROM [s.vendor_name, s.title, s.description]
            THEN 'updated'
        ELSE 'unchanged' END AS action
FROM skus s FULL JOIN (
    SELECT f[1] AS sku, last(f ORDER BY loaded_at, line_id) AS f FROM accepted GROUP BY sku
) USING (sku)
"""

LOAD_CASE_PACKS = f"""
WITH {ACCEPTED_CTE}
SELECT sku, coalesce(pack, case_pack).vendor_sku AS vendor_sku,
    coalesce(pack, case_pack).pack_size AS pack_size,
    CASE WHEN case_pack IS NULL THEN 'inserted'
        WHEN pack IS NOT NULL AND pack IS DISTINCT FROM case_pack THEN 'updated'
        ELSE 'unchanged' END AS action
FROM (FROM skus WHERE case_pack IS NOT NULL) FULL JOIN (
    SELECT f[1] AS sku, last(
        struct_pack(vendor_sku := f[5], pack_size := try_cast(f[6] AS INT))
        ORDER BY loaded_at, line_id
    ) AS pack
    FROM accepted WHERE length(f[5]) <= 20 AND regexp_full_match(f[6], '[0-9]{{1,9}}')
    GROUP BY sku
) USING (sku)
"""

STAMP_CATALOG_AUDIT = f"""
SELECT sku, if(action = 'inserted', 'catalog_job', creation_user) AS creation_user,
    if(action = 'inserted', TIMESTAMP '2025-08-01', creation_date) AS creation_date,
    if(action = 'unchanged', latest_user, 'catalog_job') AS latest_user,
    if(action = 'unchanged', latest_update, TIMESTAMP '2025-08-01') AS latest_update
FROM ({LOAD_SKU_CATALOG}) LEFT JOIN skus USING (sku)
"""
