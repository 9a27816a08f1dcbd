"""Tests for recurring expense schedules against a plain Python reference implementation."""

import random
from calendar import monthrange
from datetime import date, timedelta
from decimal import Decimal
from itertools import count, pairwise
from statistics import median_low

from tests.rows import at, day
from tests.support import bag, create_df
from tillbook import schemas
from tillbook.loaders.recurring import (
    build_payment_schedule,
    schedule_recurring_expenses,
)

NOMINAL_PERIOD_DAYS = {"DAILY": 1, "WEEKLY": 7, "MONTHLY": 30, "YEARLY": 365}


def expenses(*payments):
    return [
        (
            expense_id,
            "shop",
            at(str(paid_at)),
            expense_type,
            description,
            Decimal(total),
        )
        for expense_id, (paid_at, expense_type, description, total) in enumerate(
            payments
        )
    ]


def iter_expected_occurrences(start_date: date, frequency: str):
    for period in count():
        if frequency in ("DAILY", "WEEKLY"):
            yield start_date + timedelta(days=period * NOMINAL_PERIOD_DAYS[frequency])
        else:
            months = period * (12 if frequency == "YEARLY" else 1)
            year, month = divmod(
                start_date.year * 12 + start_date.month - 1 + months, 12
            )
            yield date(
                year, month + 1, min(start_date.day, monthrange(year, month + 1)[1])
            )


def test_payment_schedule_matches_reference_implementation(harsh_spark):
    rng = random.Random(8)
    today = day("2025-06-30")
    until = day("2025-07-31")
    payments, expected = [], []
    for description in map(str, range(60)):
        dates = [
            day(rng.choice(["2020-02-29", "2023-12-31", "2024-01-30", "2025-06-20"]))
        ]
        interval = rng.choice([1, 4, 7, 18, 30, 197, 365])
        for _ in range(rng.randint(1, 7)):
            dates.append(
                dates[-1]
                + timedelta(days=rng.choice([0, interval, interval + 1, 3 * interval]))
            )
        payments += [
            (paid_on, "Rent", description, -1 - n) for n, paid_on in enumerate(dates)
        ]
        dates = [paid_on for paid_on in dates if paid_on <= today]
        if len(set(dates)) < 3:
            continue
        median_gap = median_low((b - a).days for a, b in pairwise(sorted(set(dates))))
        frequency = min(
            NOMINAL_PERIOD_DAYS,
            key=lambda freq: abs(NOMINAL_PERIOD_DAYS[freq] - median_gap),
        )
        for due_date, next_due_date in pairwise(
            iter_expected_occurrences(dates[0], frequency)
        ):
            if due_date > until:
                break
            payment_count = sum(
                due_date <= paid_on < next_due_date for paid_on in dates
            )
            status = (
                "paid"
                if payment_count
                else "missed" if next_due_date <= today else "due"
            )
            expected.append(
                (
                    "rent",
                    description,
                    due_date,
                    frequency,
                    payment_count,
                    status,
                    -len(dates),
                )
            )
    expenses_df = create_df(
        harsh_spark, schemas.schema_ddl(schemas.EXPENSES.columns), expenses(*payments)
    )
    assert {row[3] for row in expected} == NOMINAL_PERIOD_DAYS.keys()
    assert bag(build_payment_schedule(expenses_df, today, until)) == bag(expected)
