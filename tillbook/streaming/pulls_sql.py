"""DuckDB SQL for the expected pull history after all pulls have been published."""

from tillbook.loaders.financial_sql import LOAD_FINANCIAL_EVENTS
from tillbook.plans.settlement_feed_sql import COMPRESSED_CTE
from tillbook.schemas import AMOUNTS

# Include pulled_at in the group key so that each pull is aggregated separately.
STREAM_WHOLE_PULLS = f"""
WITH all_pages AS (FROM financial_feed),
lines AS MATERIALIZED (
    WITH financial_feed AS (
        SELECT * REPLACE (struct_pack(id := group_id, pulled_at) AS group_id) FROM all_pages
    ), {COMPRESSED_CTE}
    SELECT group_id.id AS group_id, group_id.pulled_at, total,
        to_json([source_order_id, event_type, sku])::VARCHAR AS line,
        [quantity, {", ".join(AMOUNTS)}] AS figures
    FROM fed_events
),
pulls AS (
    SELECT group_id, pulled_at, count(DISTINCT page_id) AS page_count,
        lag(pulled_at) OVER (PARTITION BY group_id ORDER BY pulled_at) AS previous
    FROM all_pages GROUP BY group_id, pulled_at
),
former AS (
    SELECT p.group_id, p.pulled_at, line, figures AS former_figures
    FROM pulls p JOIN lines l ON l.group_id = p.group_id AND l.pulled_at = p.previous
)
SELECT group_id, pulled_at, page_count, count(figures) AS line_count,
    coalesce(sum(total), 0) AS event_total,
    count(figures) FILTER (former_figures IS NULL) AS added,
    count(former_figures) FILTER (figures IS NULL) AS withdrawn,
    count(*) FILTER (figures <> former_figures) AS restated
FROM pulls LEFT JOIN (FROM lines FULL JOIN former USING (group_id, pulled_at, line))
    USING (group_id, pulled_at)
GROUP BY ALL
"""

LOAD_WHOLE_PULLS = f"""
SELECT * EXCLUDE (action) FROM ({LOAD_FINANCIAL_EVENTS}) WHERE processing_status IS NOT NULL
"""
