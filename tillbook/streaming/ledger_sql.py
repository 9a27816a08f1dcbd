"""DuckDB SQL for the owner of each event key once the stream has caught up."""

from tillbook.loaders.financial_sql import FORCED_LOAD_CTE

STREAM_EVENT_CLAIMS = f"""
WITH {FORCED_LOAD_CTE}
SELECT posted_dt, event_type, source_order_id, sku, group_id, origin,
    total::DECIMAL(13, 2) AS total, count(*) OVER claims AS claim_count
FROM (
    SELECT *, 'stored' AS origin FROM remaining
    UNION ALL BY NAME SELECT *, 'feed' AS origin FROM valid_events
)
WHERE posted_dt IS NOT NULL
WINDOW claims AS (PARTITION BY posted_dt, event_type, source_order_id, sku)
QUALIFY row_number() OVER (claims ORDER BY id NULLS LAST, group_id) = 1
"""
