"""Report formatting that is independent of the machine and locale.

Numbers round half away from zero, null is treated as 0, and a minus sign appears only if the
number is still negative after rounding.
"""

import html
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    convert_timezone,
    floor,
    format_number,
    lit,
    lpad,
    nullif,
    replace,
    rpad,
    try_divide,
    when,
)

from tillbook.functions.columns import ColumnOrName, as_column, fill_null
from tillbook.functions.times import parse_timestamp, read_feed_time, site_time_text

HTML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}


def _format_signed_number(number: ColumnOrName, places: int, symbol: str) -> Column:
    rounded = F.round(fill_null(number, 0), places)
    sign = when(rounded < 0, "-").otherwise("")
    return concat(sign, lit(symbol), format_number(F.abs(rounded), places))


def number_text(number: ColumnOrName, places: int = 0) -> Column:
    """Format a number with thousands separators, e.g. `1,204` or `-0.50`."""
    return _format_signed_number(number, places, "")


def dollar_text(amount: ColumnOrName, places: int = 2) -> Column:
    """Format a dollar amount, e.g. `-$1,234.50`, or `$1,235` with `places=0`."""
    return _format_signed_number(amount, places, "$")


def format_percent(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int = 0
) -> Column:
    """Format the ratio of two amounts as a percentage, e.g. `12.5%`; zero if the denominator is 0.

    The operands are cast to a lower precision so that the quotient keeps a scale of 16. At full
    precision Spark would first round it to 6 decimal places, and a value just below a rounding
    midpoint would then round the wrong way.
    """
    operand_type = "decimal(22,2)"
    percent = try_divide(
        (as_column(numerator) * 100).cast(operand_type),
        as_column(denominator).cast(operand_type),
    )
    return concat(number_text(percent, places), lit("%"))


def left_aligned(text: ColumnOrName, width: int) -> Column:
    """Right-pad to exactly `width` characters. Longer text is truncated at the end."""
    return rpad(fill_null(text, ""), width, " ")


def right_aligned(text: ColumnOrName, width: int) -> Column:
    """Left-pad to exactly `width` characters. Longer text is truncated at the end."""
    return lpad(fill_null(text, ""), width, " ")


def html_cell(
    text: ColumnOrName,
    *,
    header: bool = False,
    css_class: str | None = None,
    css_id: str | None = None,
) -> Column:
    """Render the text as an HTML table cell, escaping markup characters."""
    tag = "th" if header else "td"
    attributes = "".join(
        f' {name}="{html.escape(value)}"'
        for name, value in (("class", css_class), ("id", css_id))
        if value
    )
    content = fill_null(text, "")
    for character, entity in HTML_ESCAPES.items():
        content = replace(content, lit(character), lit(entity))
    return concat(lit(f"<{tag}{attributes}>"), content, lit(f"</{tag}>"))


def date_text(text: ColumnOrName, zone: str) -> Column:
    """Feed time text, or a clock time of the zone, as `2025-06-01 08:00:00 EDT`; else null."""
    local_as_utc = convert_timezone(lit(zone), lit("UTC"), parse_timestamp(text))
    return site_time_text(coalesce(read_feed_time(text), local_as_utc), zone)


def duration_text(seconds: ColumnOrName) -> Column:
    """Whole seconds in words, like `2 days, 1 hour and 5 seconds`."""

    def pluralize(count: Column, unit: str) -> Column:
        return concat(
            count.cast("string"), when(count == 1, f" {unit}").otherwise(f" {unit}s")
        )

    total_seconds = fill_null(seconds, 0).cast("bigint")
    unit_counts = {
        "day": floor(total_seconds / 86400),
        "hour": floor(total_seconds / 3600) % 24,
        "minute": floor(total_seconds / 60) % 60,
    }
    prefix = concat_ws(
        ", ", *(when(n > 0, pluralize(n, unit)) for unit, n in unit_counts.items())
    )
    return concat_ws(
        " and ", nullif(prefix, lit("")), pluralize(total_seconds % 60, "second")
    )


def format_report(
    df: DataFrame, formatters: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Apply a formatter to each named column, e.g. `{"net_income": dollar_text}`."""
    return df.withColumns(
        {name: formatter(df[name]) for name, formatter in formatters.items()}
    )
