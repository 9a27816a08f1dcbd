"""DuckDB SQL equivalents of the ledger measures and the cost join."""

from tillbook.schemas import AMOUNTS

IS_SALE = "lower(rtrim(event_type, ' ')) = 'order'"
IS_REFUND = "lower(rtrim(event_type, ' ')) = 'refund'"
NORMALIZED_TYPE = "lower(rtrim(type, ' '))"
NET_UNITS = f"if({IS_REFUND}, -quantity, quantity)"
TOTAL_AMOUNT = f"({' + '.join(AMOUNTS)})"
GROSS_SALES = """(product_charges + shipping_charges + giftwrap_charges
    + product_charges_tax + shipping_charges_tax + giftwrap_charges_tax)"""

STRICT_COST_JOIN_CONDITION = """c.sku = e.sku AND c.start_date::TIMESTAMP < e.posted_dt
    AND coalesce(c.end_date::TIMESTAMP > e.posted_dt, true)"""


def join_costs_sql(
    ledger: str = "financial_shipment_events", costs: str = "sku_costs"
) -> str:
    """Build a range join of events to every cost row in effect, using exclusive date bounds."""
    return f"""(
        SELECT e.*, c.start_date, c.cost, -c.cost::DECIMAL(38, 2) * {NET_UNITS} AS cogs
        FROM {ledger} e JOIN {costs} c ON {STRICT_COST_JOIN_CONDITION}
    )"""


def cost_as_of_sql(sku: str, as_of_date: str) -> str:
    """Build a subquery for the cost in the latest-starting row whose range includes the date."""
    return f"""(
        SELECT arg_max(c.cost, c.start_date)::DECIMAL(38, 2) FROM sku_costs c
        WHERE c.sku = {sku} AND {as_of_date} BETWEEN c.start_date AND coalesce(c.end_date, 'infinity')
    )"""
