"""Daily, weekly, monthly and yearly recurrences from a start date.

A recurrence is a struct with a `name`, a length in calendar `months` (0 for daily and weekly)
and a nominal length in `days`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    date_add,
    datediff,
    floor,
    greatest,
    least,
    lit,
    month,
    sequence,
    struct,
    transform,
    when,
    year,
)

# Recurrence name -> (nominal days, calendar months).
RECURRENCES = {
    "DAILY": (1, 0),
    "WEEKLY": (7, 0),
    "MONTHLY": (30, 1),
    "YEARLY": (365, 12),
}


def recurrence_from_name(name: str) -> Column:
    days, months = map(lit, RECURRENCES[name])
    return struct(days.alias("days"), months.alias("months"), lit(name).alias("name"))


def nearest_recurrence(gap_days: Column) -> Column:
    """Return the recurrence with the nominal length closest to the gap. Ties go to the shorter."""
    candidates = (
        struct(
            F.abs(gap_days - days).alias("error"),
            recurrence_from_name(name).alias("recurrence"),
        )
        for name, (days, _) in RECURRENCES.items()
    )
    return least(*candidates)["recurrence"]


def occurrence(first: Column, recurrence: Column, number: Column) -> Column:
    """Return the date `number` periods after `first`, clamped to month end in shorter months."""
    by_months = add_months(first, number * recurrence["months"])
    by_days = date_add(first, number * recurrence["days"])
    return when(recurrence["months"] > 0, by_months).otherwise(by_days)


def period_number(first: Column, recurrence: Column, day: Column) -> Column:
    """Return the index of the last `occurrence` on or before `day`. Requires `day >= first`."""
    months = (year(day) - year(first)) * 12 + month(day) - month(first)
    periods = when(recurrence["months"] > 0, months / recurrence["months"]).otherwise(
        datediff(day, first) / recurrence["days"]
    )
    upper_bound = floor(periods).cast("int")
    return upper_bound - (occurrence(first, recurrence, upper_bound) > day).cast("int")


def occurrence_dates(first: Column, recurrence: Column, last_day: Column) -> Column:
    """Return an array of `first` and all later occurrences up to and including `last_day`."""
    last_period = period_number(first, recurrence, greatest(first, last_day))
    return transform(
        sequence(lit(0), last_period), lambda n: occurrence(first, recurrence, n)
    )
