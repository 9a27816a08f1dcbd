"""String comparison, validation and splitting."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    length,
    lower,
    rtrim,
    split,
    transform,
    when,
)

from tillbook.functions.columns import ColumnOrName, as_column
from tillbook.schemas import MAX_SKU_LENGTH, MONEY

AMOUNT_PATTERN = r"-?[0-9]{1,11}(\.[0-9]{1,2})?"


def folded(text: ColumnOrName) -> Column:
    """Normalize text for label comparison by lowercasing and trimming trailing spaces."""
    return lower(rtrim(text))


def matches_label(text: ColumnOrName, *labels: str) -> Column:
    """Check whether the text equals any of the labels, ignoring case and trailing spaces."""
    return folded(text).isin(*(label.lower() for label in labels))


def contains_ignore_case(text: ColumnOrName, substring: str) -> Column:
    """Check whether the text contains the substring, ignoring case."""
    return lower(text).contains(substring.lower())


def fully_matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the whole string matches the regex. Unlike `$`, rejects a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def is_valid_sku(sku: ColumnOrName) -> Column:
    """Check that a SKU is non-empty and at most `MAX_SKU_LENGTH` characters long."""
    return length(sku).between(1, MAX_SKU_LENGTH)


def read_amount(text: ColumnOrName) -> Column:
    """Parse a plain decimal string such as `-12.5` as `MONEY`; null if invalid."""
    return when(fully_matches(text, AMOUNT_PATTERN), as_column(text).try_cast(MONEY))


def split_on_literal(text: ColumnOrName, delimiter: str) -> Column:
    """Split on a literal delimiter, keeping empty fields."""
    return split(text, re.escape(delimiter))


def drop_trailing_empty_fields(fields: ColumnOrName) -> Column:
    """Truncate an array of fields after its last non-empty element."""
    non_empty_positions = transform(
        fields, lambda field, index: when(field != "", index + 1).otherwise(0)
    )
    return F.slice(fields, 1, array_max(non_empty_positions))
