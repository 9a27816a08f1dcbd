"""DuckDB SQL for the final output of the feed streams, computed over the full feeds."""

from tillbook.loaders.financial_sql import build_group_aggregate_sql
from tillbook.loaders.inbound_sql import (
    SINGLE_RUN,
    build_current_lines_sql,
    build_current_shipments_sql,
)
from tillbook.loaders.inventory_sql import MERGED_STOCK
from tillbook.plans.settlement_feed_sql import COMPRESSED_CTE

STREAM_FINANCIAL_EVENTS = f"""
WITH {COMPRESSED_CTE}
SELECT group_id, pulled_at, processing_status, currency_count > 1 AS quarantined,
    if(quarantined, 0, {build_group_aggregate_sql("count(*)", "fed_events")}) AS event_count,
    if(quarantined, 0, {build_group_aggregate_sql("sum(total)", "fed_events")}) AS event_total,
    if(quarantined, 0, {build_group_aggregate_sql("sum(total)", "fed_expenses")}) AS expense_total
FROM headers g JOIN currencies USING (group_id)
"""

STREAM_INVENTORY = f"SELECT * EXCLUDE (action) FROM ({MERGED_STOCK})"

STREAM_INBOUND = f"""
SELECT ext_shipment_id, sku, condition_name, destination, quantity_shipped, quantity_in_case,
    quantity_received
FROM {build_current_shipments_sql(SINGLE_RUN)} LEFT JOIN {build_current_lines_sql(SINGLE_RUN)} USING (ext_shipment_id)
"""
