"""Small helpers for combining columns."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, explode, expr, lit, when

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def sum_columns(names: Iterable[str]) -> Column:
    """Return the row-wise sum of the named columns."""
    return expr(" + ".join(names))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def fill_null(column: ColumnOrName, default: object) -> Column:
    """Replace nulls with a literal default."""
    return coalesce(column, lit(default))


def first_match(cases: Mapping[str, Column], otherwise: str | None = None) -> Column:
    """Build a CASE WHEN expression that returns the label of the first true condition."""
    (label, condition), *rest = cases.items()
    result = when(condition, label)
    for label, condition in rest:
        result = result.when(condition, label)
    return result.otherwise(otherwise)


def fill_null_array(column: ColumnOrName) -> Column:
    """Replace a null array with an empty array."""
    return coalesce(column, array())


def with_pushdown_barrier(expression: Column) -> Column:
    """Wrap an expensive expression so that predicate pushdown does not duplicate it.

    Spark pushes a filter below a projection by inlining the projected expression, which would
    parse a document once per reference. It does not push filters below a generator.
    """
    return explode(array(expression))
