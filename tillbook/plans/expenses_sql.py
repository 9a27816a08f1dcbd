"""Expense and tax reports in DuckDB SQL."""

from tillbook.functions.ledger_sql import NORMALIZED_TYPE

MONTHLY_EXPENSES = f"""
SELECT 2024 AS year, 6 AS month, {NORMALIZED_TYPE} AS type,
    lower(rtrim(description, ' ')) AS description, sum(total) AS total
FROM expenses WHERE strftime(expense_datetime, '%Y-%m') = '2024-06'
GROUP BY ALL ORDER BY type NULLS FIRST, description NULLS FIRST
"""

SALARY_LIST = f"""
SELECT id, expense_datetime, description, total FROM expenses
WHERE {NORMALIZED_TYPE} = 'salary' ORDER BY expense_datetime, id
"""

SGA_BY_MONTH = f"""
SELECT month(expense_datetime)::INT AS month, {NORMALIZED_TYPE} AS expense_type, sum(total) AS amount
FROM expenses WHERE year(expense_datetime) = 2024 AND expense_type IN ('salary', 'rent')
GROUP BY ALL ORDER BY month, expense_type
"""

TAX_EXPENSES = f"""
SELECT month, expense_type, sum(amount) AS amount
FROM (
    SELECT month(expense_datetime)::INT AS month, {NORMALIZED_TYPE} AS expense_type,
        sum(total) AS amount
    FROM expenses WHERE year(expense_datetime) = 2024 GROUP BY ALL
    UNION ALL
    SELECT month(expense_dt)::INT, {NORMALIZED_TYPE}, sum(total)
    FROM financial_expense_events WHERE year(expense_dt) = 2024 GROUP BY ALL
) parts
WHERE parts.amount <> 0 GROUP BY ALL ORDER BY month, amount
"""

SALES_TAX_SUMMARY = """
SELECT month(posted_dt)::INT AS month, marketplace, currency_code,
    sum(product_charges_tax + shipping_charges_tax + giftwrap_charges_tax) AS tax_collected,
    sum(marketplace_facilitator_tax) AS tax_withheld, tax_collected + tax_withheld AS tax_remaining
FROM financial_shipment_events WHERE year(posted_dt) = 2024
GROUP BY month, marketplace, currency_code
"""
