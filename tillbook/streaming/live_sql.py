"""DuckDB SQL for the monthly profit report once the live loads have caught up."""

from tillbook.loaders.financial_sql import NORMAL_LOAD_CTE
from tillbook.plans.profit_sql import monthly_profit_sql

KEEP_BOOKS_LIVE = f"""
WITH {NORMAL_LOAD_CTE}
{monthly_profit_sql("new_ledger", "sku_costs", "expenses")}
"""
