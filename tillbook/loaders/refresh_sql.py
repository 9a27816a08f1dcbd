"""DuckDB SQL equivalent of the monthly profit report after all loaders have run."""

from tillbook.loaders.catalog_sql import LOAD_SKU_CATALOG
from tillbook.loaders.costs_sql import build_loaded_costs_sql
from tillbook.loaders.expenses_sql import ADD_EXPENSES
from tillbook.loaders.financial_sql import NORMAL_LOAD_CTE
from tillbook.loaders.inbound_sql import DAYTIME_THEN_FLUSH, build_current_lines_sql
from tillbook.plans.profit_sql import monthly_profit_sql
from tillbook.sources.feeds_sql import STOCK_POLLS_CTE

REFRESH_BOOKS = f"""
WITH {NORMAL_LOAD_CTE},
known_skus AS (
    SELECT sku FROM ({LOAD_SKU_CATALOG})
    UNION SELECT sku FROM loaded_events
    UNION SELECT sku FROM (WITH {STOCK_POLLS_CTE} FROM polls)
    UNION SELECT sku FROM {build_current_lines_sql(DAYTIME_THEN_FLUSH)} WHERE length(sku) BETWEEN 1 AND 20
),
new_costs AS ({build_loaded_costs_sql("known_skus")}),
all_expenses AS (
    FROM expenses UNION ALL BY NAME FROM ({ADD_EXPENSES}) WHERE outcome = 'inserted'
)
{monthly_profit_sql("new_ledger", "new_costs", "all_expenses")}
"""
