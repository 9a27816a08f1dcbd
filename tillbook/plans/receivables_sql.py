"""The receivables and clawback matching reports in DuckDB SQL."""

from tillbook.functions.ledger_sql import IS_REFUND, IS_SALE

MARKETPLACE_RECEIVABLES = """
WITH settlements AS (
    SELECT *, if(transfer_status = 'Succeeded', date_trunc('month', fund_transfer_dt), NULL) AS paid
    FROM financial_event_groups
),
accruals AS (
    SELECT currency_code, paid, date_trunc('month', coalesce(dated, event_start_dt)) AS due, amount
    FROM (
        SELECT id, event_start_dt AS dated, beginning_balance AS amount FROM settlements
        UNION ALL SELECT feg_id, posted_dt, total FROM financial_shipment_events
        UNION ALL SELECT feg_id, expense_dt, total FROM financial_expense_events
    ) JOIN settlements USING (id)
),
months AS (
    SELECT currency_code AS code, unnest(generate_series(
        min(least(due, paid)), max(greatest(due, paid)), INTERVAL 1 MONTH)) AS period
    FROM accruals GROUP BY code
),
flows AS (
    SELECT code, period,
        (SELECT coalesce(sum(amount), 0) FROM accruals WHERE currency_code = code AND due = period)
            AS accrued,
        (SELECT coalesce(sum(total), 0) FROM settlements
            WHERE currency_code = code AND paid = period) AS paid_out,
        (SELECT coalesce(sum(amount), 0) FROM accruals WHERE currency_code = code AND paid = period)
            AS settled
    FROM months
)
SELECT code AS currency_code, strftime(period, '%Y-%m') AS month, accrued, paid_out,
    paid_out - settled AS unexplained,
    sum(accrued - settled) OVER (PARTITION BY code ORDER BY period) AS receivable
FROM flows
"""

# The recursive CTE allocates units to clawbacks sequentially within each SKU and currency.
MATCH_CLAWBACKS_TO_REIMBURSEMENTS = f"""
WITH RECURSIVE adjustments AS MATERIALIZED (
    SELECT id, sku, currency_code, quantity, total, event_type ILIKE '%clawback%' AS is_clawback,
        sum(if(is_clawback, 0, quantity)) OVER in_turn AS paid_units,
        count(*) FILTER (is_clawback) OVER in_turn AS turn
    FROM financial_shipment_events
    WHERE posted_dt IS NOT NULL AND quantity > 0 AND NOT ({IS_SALE} OR {IS_REFUND})
        AND (is_clawback OR total > 0)
    WINDOW in_turn AS (PARTITION BY sku, currency_code ORDER BY posted_dt, id)
),
takings(sku, currency_code, turn, before, after) AS (
    SELECT DISTINCT sku, currency_code, 0::BIGINT, 0::BIGINT, 0::BIGINT FROM adjustments
    UNION ALL
    SELECT sku, currency_code, c.turn, after, least(after + quantity, paid_units)
    FROM takings t JOIN adjustments c USING (sku, currency_code)
    WHERE is_clawback AND c.turn = t.turn + 1
),
clawbacks AS (FROM adjustments JOIN takings USING (sku, currency_code, turn) WHERE is_clawback)
SELECT id AS clawback_id, reimbursement_id, sku, currency_code, units::BIGINT AS units,
    (-total * units)::DOUBLE / quantity AS clawed_back,
    coalesce((paid * units)::DOUBLE / paid_quantity, 0) AS reimbursed
FROM (
    SELECT c.*, r.id AS reimbursement_id, r.total AS paid, r.quantity AS paid_quantity,
        (least(after, r.paid_units) - greatest(before, r.paid_units - r.quantity))::BIGINT AS units
    FROM clawbacks c JOIN adjustments r USING (sku, currency_code) WHERE NOT r.is_clawback
    UNION ALL BY NAME SELECT *, quantity - (after - before) AS units FROM clawbacks
)
WHERE units > 0
"""
