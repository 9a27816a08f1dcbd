"""DuckDB SQL equivalents of the settlement loads."""

from tillbook.plans.settlement_feed_sql import COMPRESSED_CTE
from tillbook.schemas import AMOUNTS, MONEY

FITS_MONEY_CONDITION = " AND ".join(
    f"try_cast({column} AS {MONEY}) IS NOT NULL" for column in (*AMOUNTS, "total")
)


def build_loaded_books_cte(listed: str, skipped: str) -> str:
    """Build the CTEs for a settlement load.

    Includes `plan`, `stored_events`, `stored_expenses`, `new_ledger` and `new_expenses`, each with
    a `group_id` column.
    """
    return f"""{COMPRESSED_CTE},
stored_groups AS (
    SELECT id AS feg_id, ext_financial_event_group_id AS group_id, processing_status, total
    FROM financial_event_groups
),
stored_events AS (
    SELECT e.*, group_id FROM financial_shipment_events e LEFT JOIN stored_groups USING (feg_id)
),
stored_expenses AS (
    SELECT x.*, group_id FROM financial_expense_events x LEFT JOIN stored_groups USING (feg_id)
),
plan AS (
    SELECT group_id, h.processing_status, h.original_total.amount AS total, CASE
        WHEN currency_count > 1 OR h.processing_status IS NULL OR h.original_total.amount IS NULL
            OR h.original_total.currency IS NULL OR h.beginning_balance.amount IS NULL
            THEN 'quarantined'
        WHEN g.feg_id IS NULL THEN 'inserted'
        WHEN {skipped} THEN 'skipped'
        ELSE 'replaced' END AS action
    FROM headers h JOIN currencies USING (group_id) LEFT JOIN stored_groups g USING (group_id)
    WHERE {listed}
),
loaded AS (FROM plan WHERE action IN ('inserted', 'replaced')),
remaining AS (FROM stored_events ANTI JOIN loaded USING (group_id)),
valid_events AS (
    FROM fed_events SEMI JOIN loaded USING (group_id)
    WHERE source_order_id IS NOT NULL AND event_type IS NOT NULL AND marketplace IS NOT NULL
        AND length(sku) <= 20 AND try_cast(quantity AS INT) IS NOT NULL AND {FITS_MONEY_CONDITION}
),
loaded_events AS (
    FROM valid_events ANTI JOIN remaining USING (posted_dt, event_type, source_order_id, sku)
    QUALIFY posted_dt IS NULL
        OR group_id = min(group_id) OVER (PARTITION BY posted_dt, event_type, source_order_id, sku)
),
new_ledger AS (FROM remaining UNION ALL BY NAME FROM loaded_events),
new_expenses AS (
    FROM stored_expenses ANTI JOIN loaded USING (group_id)
    UNION ALL BY NAME
    FROM fed_expenses SEMI JOIN loaded USING (group_id) WHERE expense_dt IS NOT NULL
)"""


def build_group_aggregate_sql(aggregate: str, table: str) -> str:
    return f"(SELECT coalesce({aggregate}, 0) FROM {table} t WHERE t.group_id = g.group_id)"


NORMAL_LOAD_CTE = build_loaded_books_cte(
    listed="true",
    skipped="""g.processing_status = 'Closed'
        OR g.processing_status = h.processing_status AND g.total = h.original_total.amount""",
)

FORCED_LOAD_CTE = build_loaded_books_cte(listed="true", skipped="false")

LOAD_FINANCIAL_EVENTS = f"""
WITH {NORMAL_LOAD_CTE}
SELECT *, {build_group_aggregate_sql("count(*)", "new_ledger")} AS event_count,
    {build_group_aggregate_sql("sum(t.total)", "new_ledger")} AS event_total,
    {build_group_aggregate_sql("count(*)", "new_expenses")} AS expense_count,
    {build_group_aggregate_sql("sum(t.total)", "new_expenses")} AS expense_total
FROM (
    SELECT group_id, coalesce(p.action, 'untouched') AS action,
        coalesce(l.processing_status, s.processing_status) AS processing_status,
        coalesce(l.total, s.total) AS total
    FROM plan p LEFT JOIN loaded l USING (group_id) FULL JOIN stored_groups s USING (group_id)
) g
"""

RELOAD_FINANCIAL_GROUPS = f"""
WITH {build_loaded_books_cte(listed="g.processing_status = 'Closed'", skipped="false")}
SELECT group_id, action, {build_group_aggregate_sql("count(*)", "stored_events")} AS events_before,
    {build_group_aggregate_sql("count(*)", "new_ledger")} AS events_after,
    {build_group_aggregate_sql("sum(selling_fees)", "stored_events")} AS selling_fees_before,
    {build_group_aggregate_sql("sum(selling_fees)", "new_ledger")} AS selling_fees_after,
    {build_group_aggregate_sql("sum(t.total)", "stored_events")} AS total_before,
    {build_group_aggregate_sql("sum(t.total)", "new_ledger")} AS total_after,
    {build_group_aggregate_sql("sum(t.total)", "stored_expenses")} AS expenses_before,
    {build_group_aggregate_sql("sum(t.total)", "new_expenses")} AS expenses_after
FROM plan g
"""
