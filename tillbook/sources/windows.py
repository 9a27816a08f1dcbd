"""Resolve the time window of a feed that a run processes."""

import calendar
import re
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column

from tillbook.functions.columns import ColumnOrName
from tillbook.functions.times import in_period

DURATIONS = ("DAY", "WEEK", "MONTH")

# Marketplace data takes two minutes to finalize, so clamp later window ends with a one-minute margin.
SETTLING_TIME = timedelta(minutes=2)
SAFE_DELAY = timedelta(minutes=3)


@dataclass(frozen=True)
class FeedWindow:
    """The half-open interval `[start, end)`, with no upper bound if `end` is None."""

    start: datetime
    end: datetime | None = None

    def holds(self, timestamp: ColumnOrName) -> Column:
        return in_period(timestamp, self.start, self.end)


def parse_day(text: str) -> datetime:
    """Parse a `YYYY-MM-DD` string into a datetime at the start of that day."""
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        raise ValueError(f"a date must look like YYYY-MM-DD, not {text!r}")
    return datetime.fromisoformat(text)


def shift_day(day: datetime, duration: str, periods: int) -> datetime:
    """Shift a date by `periods` days, weeks or months, clamping to the end of a shorter month."""
    if duration not in DURATIONS:
        raise ValueError(
            f"a duration must be one of {', '.join(DURATIONS)}, not {duration!r}"
        )
    if duration != "MONTH":
        return day + timedelta(days=periods * (7 if duration == "WEEK" else 1))
    year, month_index = divmod(day.year * 12 + day.month - 1 + periods, 12)
    _, days_in_month = calendar.monthrange(year, month_index + 1)
    return datetime(year, month_index + 1, min(day.day, days_in_month))


def resolve_feed_window(
    now: datetime,
    start: str | None = None,
    end: str | None = None,
    duration: str | None = None,
    default_days_back: int = 0,
) -> FeedWindow:
    """Build a window from at most two of `start`, `end` and `duration`.

    If the start is not given and can't be derived, it is `default_days_back` days before today.
    Raises ValueError for a future start, malformed date, unknown duration or end before the start.
    """
    if None not in (start, end, duration):
        raise ValueError("give at most two of start, end and duration")
    window_end = None if end is None else parse_day(end)
    if start is not None:
        window_start = parse_day(start)
    elif window_end is not None and duration is not None:
        window_start = shift_day(window_end, duration, -1)
    else:
        window_start = datetime(now.year, now.month, now.day) - timedelta(
            days=default_days_back
        )
    if window_end is None and duration is not None:
        window_end = shift_day(window_start, duration, 1)

    if window_start > now:
        raise ValueError(f"the window starts in the future, on {window_start:%Y-%m-%d}")
    if window_end is not None and window_end < window_start:
        raise ValueError("the window ends before it starts")
    if window_end is not None and window_end > now - SETTLING_TIME:
        window_end = now - SAFE_DELAY
    return FeedWindow(window_start, window_end)
