"""Inbound shipment reports in DuckDB SQL."""

from tillbook.functions.ledger_sql import NORMALIZED_TYPE, cost_as_of_sql
from tillbook.loaders.inbound_sql import SINGLE_RUN, build_current_lines_sql
from tillbook.sources.feeds_sql import INBOUND_ITEMS_CTE

INBOUND_FEE_TOTALS = f"""
SELECT {NORMALIZED_TYPE} AS type, sum(total) AS total
FROM financial_expense_events WHERE type ILIKE '%inbound%' GROUP BY ALL
"""

INBOUND_UNIT_TOTALS = f"""
SELECT sum(quantity_shipped)::BIGINT AS shipped, sum(quantity_received)::BIGINT AS received
FROM {build_current_lines_sql(SINGLE_RUN)}
"""

ALLOCATE_INBOUND_FEES = f"""
SELECT *, fee_per_unit * shipped_units AS allocated_fee
FROM (
    SELECT *, (SELECT coalesce(sum(total), 0) FROM ({INBOUND_FEE_TOTALS}))
        / sum(shipped_units) OVER () AS fee_per_unit
    FROM (
        SELECT sku, sum(quantity_shipped)::BIGINT AS shipped_units
        FROM {build_current_lines_sql(SINGLE_RUN)} GROUP BY sku HAVING shipped_units > 0
    )
)
"""

NORMALIZE_INBOUND_LISTS = f"""
WITH {INBOUND_ITEMS_CTE}
SELECT record_id, item_pos, shipment_id, shape, sku, quantity_shipped, quantity_in_case,
    quantity_received
FROM records LEFT JOIN inbound_items USING (record_id)
"""

INBOUND_SHORTAGES = f"""
WITH {INBOUND_ITEMS_CTE},
last_records AS (
    FROM records WHERE shipment_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY polled_at DESC, record_id DESC) = 1
)
SELECT shipment_id, sku, shipped, received, shipped - received AS missing_units,
    (shipped - received) * {cost_as_of_sql("s.sku", "s.polled_at::DATE")} AS missing_value
FROM (
    SELECT shipment_id, sku, polled_at, sum(quantity_shipped)::BIGINT AS shipped,
        sum(quantity_received)::BIGINT AS received
    FROM last_records JOIN inbound_items USING (record_id)
    WHERE shipment_status = 'CLOSED' AND sku IS NOT NULL
        AND quantity_shipped IS NOT NULL AND quantity_received IS NOT NULL
    GROUP BY ALL
) s
WHERE received < shipped
"""

INBOUND_LEAD_TIMES = """
WITH shipments AS (
    SELECT shipment_id, min(polled_at) FILTER (shipment_status = 'SHIPPED') AS dispatch,
        last(destination ORDER BY polled_at, record_id) AS destination
    FROM inbound_feed WHERE shipment_id IS NOT NULL GROUP BY shipment_id
),
timed AS (
    SELECT destination, (
        SELECT date_sub('microsecond', s.dispatch, min(polled_at)) / 3.6e9 FROM inbound_feed f
        WHERE f.shipment_id = s.shipment_id AND polled_at > s.dispatch
            AND shipment_status IN ('RECEIVING', 'CLOSED')
    ) AS taken
    FROM shipments s WHERE dispatch IS NOT NULL
)
SELECT destination, count(taken) AS received_count, count(*) - count(taken) AS pending_count,
    avg(taken) AS mean_hours, median(taken) AS median_hours, max(taken) AS max_hours
FROM timed GROUP BY destination
"""
