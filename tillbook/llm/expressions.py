"""Column helpers that prevent Spark from re-evaluating expensive expressions."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, array, col, shiftrightunsigned, xxhash64

from tillbook.functions.columns import ColumnOrName, with_pushdown_barrier


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if lambdas in `body` reference it.

    Implemented as an `aggregate` over an empty array. Unlike `transform`, this copies neither the
    value nor the result.
    """
    return aggregate(array(), value, lambda acc, _: acc, lambda acc: body(acc))


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing columns with the same names."""
    temp_col = f"record_{uuid4().hex}"
    with_struct = df.withColumn(temp_col, with_pushdown_barrier(struct_col))
    field_names = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {name: col(temp_col)[name] for name in field_names}
    ).drop(temp_col)


def uniform_hash(*columns: ColumnOrName) -> Column:
    """Hash the columns to a pseudo-random value in [0, 1) that is deterministic across retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)
