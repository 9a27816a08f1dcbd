"""The profit reports in DuckDB SQL."""

from tillbook.functions.ledger_sql import (
    TOTAL_AMOUNT,
    NORMALIZED_TYPE,
    NET_UNITS,
    cost_as_of_sql,
    join_costs_sql,
)


def monthly_profit_sql(ledger_table: str, costs_table: str, expenses_table: str) -> str:
    return f"""
SELECT strftime(period, '%Y') AS year, strftime(period, '%m') AS month, order_count, unit_count,
    product_sales, selling_fees, cogs, coalesce(other, 0) AS expenses, coalesce(overhead, 0) AS sga,
    product_sales + selling_fees + cogs + coalesce(other, 0) + coalesce(overhead, 0) AS net_income
FROM (
    SELECT date_trunc('month', posted_dt) AS period, count(DISTINCT source_order_id) AS order_count,
        sum(quantity)::BIGINT AS unit_count, sum(product_charges) AS product_sales,
        sum({TOTAL_AMOUNT} - product_charges) AS selling_fees, sum(cogs) AS cogs
    FROM {join_costs_sql(ledger_table, costs_table)} GROUP BY period
) LEFT JOIN (
    SELECT date_trunc('month', expense_datetime) AS period,
        sum(total) FILTER ({NORMALIZED_TYPE} NOT IN ('salary', 'rent')) AS other,
        sum(total) FILTER ({NORMALIZED_TYPE} IN ('salary', 'rent')) AS overhead
    FROM {expenses_table} GROUP BY period
) USING (period)
ORDER BY period
"""


MONTHLY_PL = monthly_profit_sql("financial_shipment_events", "sku_costs", "expenses")

MONTHLY_PL_CONVERTED = f"""
SELECT year, month, order_count, unit_count, unconverted_events, c.product_sales, c.selling_fees,
    c.cogs, expenses, sga, c.product_sales + c.selling_fees + c.cogs + expenses + sga AS net_income
FROM ({MONTHLY_PL}) JOIN (
    SELECT strftime(posted_dt, '%Y') AS year, strftime(posted_dt, '%m') AS month,
        count(DISTINCT id) FILTER (usd IS NULL) AS unconverted_events,
        coalesce(round(sum(product_charges * usd), 2), 0) AS product_sales,
        coalesce(round(sum(({TOTAL_AMOUNT} - product_charges) * usd), 2), 0) AS selling_fees,
        coalesce(sum(cogs) FILTER (usd IS NOT NULL), 0) AS cogs
    FROM (
        SELECT *, if(currency_code = 'USD', 1, (
            SELECT arg_max(rate, (day, rate_id)) FROM exchange_rates r
            WHERE r.currency_code = e.currency_code AND rate > 0 AND day <= posted_dt::DATE
        ))::DECIMAL(20, 6) AS usd
        FROM {join_costs_sql()} e
    )
    GROUP BY ALL
) c USING (year, month)
ORDER BY year, month
"""

TRADE_BY_CURRENCY = f"""
SELECT strftime(posted_dt, '%Y-%m') AS month, currency_code, sum({NET_UNITS})::BIGINT AS net_units,
    sum(product_charges) AS product_sales, sum({TOTAL_AMOUNT} - product_charges) AS fees,
    sum({TOTAL_AMOUNT}) AS proceeds, sum(cogs) AS cogs
FROM {join_costs_sql()} GROUP BY ALL ORDER BY month, currency_code
"""

SKU_PL_MONTHLY = f"""
SELECT strftime(posted_dt, '%Y') AS year, strftime(posted_dt, '%m') AS month, sku,
    count(DISTINCT source_order_id) AS order_count, sum(quantity)::BIGINT AS unit_count,
    sum(product_charges) AS product_sales,
    sum({TOTAL_AMOUNT} - product_charges - fba_fees) AS selling_fees, sum(fba_fees) AS fba_fees,
    sum(cogs) AS cogs, sum({TOTAL_AMOUNT} + cogs) AS net_income
FROM {join_costs_sql()}
GROUP BY ALL ORDER BY year, month, net_income
"""

SKU_MONTHLY_PL = (
    f"FROM ({SKU_PL_MONTHLY}) WHERE sku = 'QX-7000-PRO' ORDER BY year, month"
)

MONTH_END_CLOSE = f"""
WITH lines AS (
    SELECT posted_dt AS moment, (unit_cost IS NULL)::INT AS uncosted,
        product_charges AS sales, {TOTAL_AMOUNT} - product_charges AS fee,
        -unit_cost * {NET_UNITS} AS goods
    FROM (
        SELECT *, {cost_as_of_sql("e.sku", "e.posted_dt::DATE")} AS unit_cost
        FROM financial_shipment_events e
    )
    UNION ALL BY NAME SELECT expense_dt AS moment, total AS charged FROM financial_expense_events
    UNION ALL BY NAME SELECT expense_datetime AS moment,
        if({NORMALIZED_TYPE} IN ('salary', 'rent'), total, 0) AS overhead, total - overhead AS other
    FROM expenses
)
SELECT strftime(moment, '%Y-%m') AS month, coalesce(sum(uncosted), 0)::BIGINT AS uncosted_events,
    coalesce(sum(sales), 0) AS product_sales, coalesce(sum(fee), 0) AS fees,
    coalesce(sum(goods), 0) AS cogs, coalesce(sum(charged), 0) AS marketplace_expenses,
    coalesce(sum(overhead), 0) AS sga, coalesce(sum(other), 0) AS other_expenses,
    product_sales + fees + cogs + marketplace_expenses + sga + other_expenses AS net_income
FROM lines GROUP BY month ORDER BY month NULLS FIRST
"""


def local_day_sql(time_col: str) -> str:
    return f"timezone('America/New_York', timezone('UTC', {time_col}))::DATE"


LOCAL_DAILY_JOURNAL = f"""
WITH lines AS (
    SELECT day, (unit_cost IS NULL)::INT AS uncosted,
        product_charges + shipping_charges + giftwrap_charges AS sold,
        product_charges_tax + shipping_charges_tax + giftwrap_charges_tax
            + marketplace_facilitator_tax AS tax,
        promotional_rebates + selling_fees + fba_fees + other_fees AS fee,
        -unit_cost * {NET_UNITS} AS goods
    FROM (
        SELECT *, {cost_as_of_sql("e.sku", "e.day")} AS unit_cost
        FROM (SELECT *, {local_day_sql("posted_dt")} AS day FROM financial_shipment_events) e
        WHERE day IS NOT NULL
    )
    UNION ALL BY NAME SELECT {local_day_sql("expense_dt")} AS day, total AS charged
    FROM financial_expense_events
    UNION ALL BY NAME SELECT {local_day_sql("expense_datetime")} AS day, total AS own FROM expenses
)
SELECT *, sum(net_income) OVER (PARTITION BY date_trunc('month', day) ORDER BY day) AS month_to_date
FROM (
    SELECT day, coalesce(sum(uncosted), 0)::BIGINT AS uncosted_events,
        coalesce(sum(sold), 0) AS sales, coalesce(sum(tax), 0) AS sales_tax,
        coalesce(sum(fee), 0) AS fees, coalesce(sum(goods), 0) AS cogs,
        coalesce(sum(charged), 0) AS marketplace_expenses, coalesce(sum(own), 0) AS own_expenses,
        sales + sales_tax + fees + cogs + marketplace_expenses + own_expenses AS net_income
    FROM lines GROUP BY day
)
ORDER BY day
"""

VENDOR_PROFITABILITY = f"""
SELECT *, rank() OVER (PARTITION BY year ORDER BY contrib_margin DESC)::INT AS margin_rank
FROM (
    SELECT year(posted_dt)::INT AS year, coalesce(vendor_name, 'Unknown') AS vendor_name,
        count(DISTINCT sku) AS sku_count, count(DISTINCT source_order_id) AS order_count,
        sum(product_charges) AS product_sales, sum({TOTAL_AMOUNT} - product_charges) AS fees,
        sum(cogs) AS cogs, sum({TOTAL_AMOUNT} + cogs) AS contrib_margin
    FROM {join_costs_sql()} LEFT JOIN skus USING (sku) GROUP BY ALL
)
"""
