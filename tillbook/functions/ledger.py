"""Ledger event measures, shared by all reports to keep them consistent."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from tillbook.functions.columns import ColumnOrName, sum_columns
from tillbook.functions.text import matches_label
from tillbook.functions.times import format_month, truncate_to_month
from tillbook.schemas import AMOUNTS
from tillbook.vocabulary import REFUND, SALE_EVENT_TYPE

# Join key between a refund and the sale it reverses.
ORDER_LINE_KEY = ("source_order_id", "sku")

BUYER_CHARGES = ("product_charges", "shipping_charges", "giftwrap_charges")
BUYER_TAXES = ("product_charges_tax", "shipping_charges_tax", "giftwrap_charges_tax")


def is_sale() -> Column:
    return matches_label("event_type", SALE_EVENT_TYPE)


def is_refund() -> Column:
    return matches_label("event_type", REFUND)


def net_units() -> Column:
    """Return net units removed from inventory. Only refunds restock, not lost or damaged units."""
    quantity = col("quantity").cast("bigint")
    return when(is_refund(), -quantity).otherwise(quantity)


def cost_of_goods() -> Column:
    """Return an event's COGS (`cost * quantity`): negative for sales, positive for refunds."""
    total_cost = col("cost") * col("quantity")
    return when(is_refund(), total_cost).otherwise(-total_cost)


def gross_sales() -> Column:
    """Sum the buyer's product, shipping and gift wrap charges, including tax."""
    return sum_columns(BUYER_CHARGES + BUYER_TAXES)


def sum_amounts_except(*excluded: str) -> Column:
    """Sum an event's amount columns, except those in `excluded`."""
    return sum_columns(amount for amount in AMOUNTS if amount not in excluded)


def group_month(start: ColumnOrName = "event_start_dt") -> Column:
    """Return a settlement group's start month, by which the books partition its events."""
    return format_month(truncate_to_month(start))
