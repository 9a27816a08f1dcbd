"""Timestamp parsing, truncation and conversion, independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    date_format,
    hour,
    lit,
    struct,
    substring,
    timestamp_seconds,
    to_csv,
    trunc,
    unix_date,
    when,
)

from tillbook.functions.columns import ColumnOrName, as_column
from tillbook.functions.text import fully_matches
from tillbook.schemas import TIME

DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_OF_DAY_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
SECONDS_PER_HOUR = 3600
EPOCH = datetime(1970, 1, 1)

# Timestamp resolution. Adding it turns an inclusive upper bound into an exclusive one.
ONE_MICROSECOND = timedelta(microseconds=1)


def timestamp_literal(value: datetime) -> Column:
    """Return a timestamp literal for a UTC datetime."""
    return lit(value.isoformat()).cast(TIME)


def read_feed_time(text: ColumnOrName) -> Column:
    """Parse `YYYY-MM-DDTHH:MM:SS[.fraction]Z`, truncating to whole seconds; null if invalid."""
    matches_format = fully_matches(
        text, rf"{DATE_PATTERN}T{TIME_OF_DAY_PATTERN}(\.[0-9]+)?Z"
    )
    return when(
        matches_format, substring(text, 1, len("YYYY-MM-DDTHH:MM:SS")).try_cast(TIME)
    )


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse `YYYY-MM-DD HH:MM:SS` as a timestamp; null if invalid."""
    matches_format = fully_matches(text, f"{DATE_PATTERN} {TIME_OF_DAY_PATTERN}")
    return when(matches_format, as_column(text).try_cast(TIME))


def read_date(text: ColumnOrName) -> Column:
    """Parse `YYYY-MM-DD` as a date; null if invalid."""
    return when(fully_matches(text, DATE_PATTERN), as_column(text).try_cast("date"))


def truncate_to_date(time: ColumnOrName) -> Column:
    return as_column(time).cast("date")


def start_of_day(day: ColumnOrName) -> Column:
    return as_column(day).cast(TIME)


def truncate_to_month(time: ColumnOrName) -> Column:
    """Return the first day of the month, a cheap grouping key to format after aggregating."""
    return trunc(truncate_to_date(time), "month")


def format_month(month: ColumnOrName) -> Column:
    return date_format(month, "yyyy-MM")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact seconds from `start` to `end`, including the fractional part."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def hours_since_epoch(time: ColumnOrName) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return unix_date(truncate_to_date(time)) * 24 + hour(time)


def in_period(time: ColumnOrName, start: datetime, end: datetime | None) -> Column:
    """Check whether `start <= time < end`. There is no upper bound if `end` is None."""
    on_or_after_start = as_column(time) >= timestamp_literal(start)
    return (
        on_or_after_start
        if end is None
        else on_or_after_start & (as_column(time) < timestamp_literal(end))
    )


def in_year(time: ColumnOrName, year: int) -> Column:
    return in_period(time, datetime(year, 1, 1), datetime(year + 1, 1, 1))


def in_month(time: ColumnOrName, year: int, month: int) -> Column:
    next_month_start = datetime(year + month // 12, month % 12 + 1, 1)
    return in_period(time, datetime(year, month, 1), next_month_start)


def to_site_time(utc: ColumnOrName, zone: str) -> Column:
    """Convert a UTC timestamp to local time in `zone`, accounting for daylight saving."""
    return convert_timezone(lit("UTC"), lit(zone), utc)


def site_time_text(utc: ColumnOrName, zone: str) -> Column:
    """The instant as text in the given zone, like `2025-06-01 08:00:00 EDT`.

    `date_format` only knows the session's zone; the CSV writer takes the zone as an option.
    """
    instant = timestamp_seconds(seconds_between(timestamp_literal(EPOCH), utc))
    options = {
        "timeZone": zone,
        "timestampFormat": "yyyy-MM-dd HH:mm:ss zzz",
        "locale": "en-US",
    }
    return when(as_column(utc).isNotNull(), to_csv(struct(instant), options))
