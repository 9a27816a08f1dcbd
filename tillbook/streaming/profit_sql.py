"""DuckDB SQL for the incrementally maintained profit report once the stream has caught up."""

from tillbook.loaders.financial_sql import FORCED_LOAD_CTE
from tillbook.plans.profit_sql import MONTHLY_PL, monthly_profit_sql

MAINTAIN_MONTHLY_PL = f"""
WITH {FORCED_LOAD_CTE}
SELECT report.*, report.order_count - coalesce(opening.order_count, 0) AS order_change,
    report.net_income - coalesce(opening.net_income, 0) AS net_income_change
FROM ({monthly_profit_sql("new_ledger", "sku_costs", "expenses")}) report
LEFT JOIN ({MONTHLY_PL}) opening USING (year, month)
"""
