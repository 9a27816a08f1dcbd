"""Exact aggregation of monetary amounts.

Spark widens a decimal sum beyond 64 bits, which makes large aggregations about half as fast.
Amounts are summed as integer cents instead, which is exact up to 92 quadrillion dollars.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillbook.functions.columns import ColumnOrName, as_column, fill_null
from tillbook.schemas import MONEY_TOTAL


def cents(amount: ColumnOrName) -> Column:
    return (as_column(amount) * 100).cast("bigint")


def from_cents(amount_cents: ColumnOrName) -> Column:
    """Convert cents to a `MONEY_TOTAL` amount, replacing null with 0."""
    return money(as_column(amount_cents) * expr("0.01BD"))


def money(amount: ColumnOrName) -> Column:
    """Cast an amount to `MONEY_TOTAL`, replacing null with 0."""
    return fill_null(amount, 0).cast(MONEY_TOTAL)


def money_sum(amount: ColumnOrName) -> Column:
    """Sum a group's amounts, returning 0 if it has no non-null values."""
    return from_cents(F.sum(cents(amount)))
