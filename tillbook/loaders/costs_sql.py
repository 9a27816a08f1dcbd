"""DuckDB SQL equivalent of the cost load, applying each SKU's lines sequentially."""

from tillbook.sources.feeds_sql import UPLOAD_FIELDS_CTE


def build_loaded_costs_sql(catalog_table: str) -> str:
    return f"""
WITH RECURSIVE {UPLOAD_FIELDS_CTE},
changes AS (
    SELECT sku, amount, day, row_number() OVER (PARTITION BY sku ORDER BY loaded_at, line_id) AS n
    FROM (
        SELECT *, f[1] AS sku, try_cast(f[2] AS DECIMAL(13, 2)) AS amount,
            coalesce(try_cast(f[3] AS DATE), loaded_at::DATE) AS day
        FROM cost_fields WHERE usable AND f[1] IN (SELECT sku FROM {catalog_table})
        QUALIFY line_id = max(line_id) OVER (PARTITION BY file_name, loaded_at, f[1])
    )
),
states(sku, n, history) AS (
    SELECT sku, 0::BIGINT, coalesce(history, [])
    FROM (SELECT DISTINCT sku FROM changes) FULL JOIN (
        SELECT sku, list(struct_pack(start_date, cost, end_date)) AS history
        FROM sku_costs GROUP BY sku
    ) USING (sku)
    UNION ALL
    SELECT c.sku, c.n, CASE
        WHEN len([r FOR r IN history IF r.end_date IS NULL]) > 0 THEN list_append(
            [struct_update(r, end_date := least(r.end_date, day - 1))
                FOR r IN history IF r.start_date < day],
            struct_pack(start_date := day, cost := amount, end_date := NULL::DATE))
        WHEN DATE '1970-01-01' IN [r.start_date FOR r IN history] THEN history
        ELSE list_append(history,
            struct_pack(start_date := DATE '1970-01-01', cost := amount, end_date := NULL::DATE))
        END
    FROM states s JOIN changes c ON c.sku = s.sku AND c.n = s.n + 1
)
SELECT sku, unnest(history, recursive := true)
FROM (SELECT sku, arg_max(history, n) AS history FROM states GROUP BY sku)
"""


LOAD_SKU_COSTS = build_loaded_costs_sql("skus")
