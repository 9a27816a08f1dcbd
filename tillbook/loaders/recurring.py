"""Infer the frequency of salary and rent payments and maintain their due date schedule.

Payments are first aggregated to one row per series and day, so later steps are bounded by the
number of calendar days in a series rather than by its number of payments.
"""

from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    explode,
    expr,
    lag,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from tillbook import defaults
from tillbook.books.transaction import Transaction
from tillbook.functions.calendar import nearest_recurrence, occurrence, period_number
from tillbook.functions.columns import first_match
from tillbook.functions.text import folded, matches_label
from tillbook.functions.times import truncate_to_date
from tillbook.loaders.opening import open_books
from tillbook.operators.merge import Stamp, get_changed_rows
from tillbook.operators.unions import union_by_name
from tillbook.schemas import EXPENSE_SCHEDULE, EXPENSES
from tillbook.sources.tables import FolderLike, open_folder
from tillbook.vocabulary import OVERHEAD_TYPES

SERIES_KEY = ("type", "description")

# Minimum number of distinct payment dates needed to infer a frequency.
MIN_DATES = 3
HORIZON_DAYS = 31


def _aggregate_payment_days(expenses: DataFrame, today: date) -> DataFrame:
    """Aggregate by series and day into a count (`payments`) and the latest payment (`last`)."""
    is_payment = matches_label("type", *OVERHEAD_TYPES) & (col("total") < 0)
    day = truncate_to_date("expense_datetime")
    return (
        expenses.filter(
            is_payment & col("description").isNotNull() & (day <= lit(today))
        )
        .groupBy(*(folded(name).alias(name) for name in SERIES_KEY), day.alias("day"))
        .agg(
            count("*").alias("payments"),
            F.max(struct("expense_datetime", "id", "total")).alias("last"),
        )
    )


def _with_recurrence(daily_payments: DataFrame) -> DataFrame:
    """Add the series' `first` date, `recurrence` and `expected_total`, and drop short series."""
    series_window = Window.partitionBy(*SERIES_KEY)
    gap_days = datediff("day", lag("day").over(series_window.orderBy("day")))
    lower_median = expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY gap)")
    return (
        daily_payments.withColumn("gap", gap_days)
        .withColumns(
            {
                "dates": count("*").over(series_window),
                "first": F.min("day").over(series_window),
                "usual_gap": lower_median.over(series_window),
                "expected_total": F.max("last").over(series_window)["total"],
            }
        )
        .filter(col("dates") >= MIN_DATES)
        .withColumn("recurrence", nearest_recurrence(col("usual_gap")))
    )


def build_payment_schedule(expenses: DataFrame, today: date, until: date) -> DataFrame:
    """Build the schedule from payments through `today`, with due dates through `until`."""
    first_date = col("first")
    recurrence = col("recurrence")
    period = col("number")
    to_due_date = partial(occurrence, first_date, recurrence)
    to_period = partial(period_number, first_date, recurrence)
    paid_periods = (
        _with_recurrence(_aggregate_payment_days(expenses, today))
        .withColumn("paid", to_period(col("day")))
        .groupBy(*SERIES_KEY, first_date, recurrence, "expected_total", "paid")
        .agg(F.sum("payments").alias("payments"))
    )
    # Fill in the unpaid periods after each paid one, up to the next paid period or the horizon.
    next_paid = lead("paid").over(Window.partitionBy(*SERIES_KEY).orderBy("paid"))
    is_paid = period == col("paid")
    status = first_match(
        {"paid": is_paid, "missed": to_due_date(period + 1) <= lit(today)}, "due"
    )
    return (
        paid_periods.withColumn(
            "through", coalesce(next_paid - 1, to_period(lit(until)))
        )
        .withColumn("number", explode(sequence("paid", "through")))
        .select(
            *SERIES_KEY,
            to_due_date(period).alias("due_date"),
            recurrence["name"].alias("frequency"),
            when(is_paid, col("payments")).otherwise(0).alias("payment_count"),
            status.alias("status"),
            "expected_total",
        )
    )


def update_schedule(transaction: Transaction, today: date, until: date) -> None:
    """Upsert new and changed due dates, and delete stale ones."""
    table = EXPENSE_SCHEDULE
    key = list(EXPENSE_SCHEDULE.key)
    schedule = transaction.materialize(
        build_payment_schedule(transaction.read(EXPENSES), today, until)
    )
    stored = transaction.read(table)
    changed = get_changed_rows(
        schedule, stored, key, table.value_columns, transaction.stamp
    )
    stale_keys = stored.select(key).join(schedule, key, "left_anti")
    if stale_keys.isEmpty():
        transaction.upsert(table, changed)
    else:
        transaction.replace(
            table, union_by_name([stale_keys, changed.select(key)]), changed
        )


def schedule_recurring_expenses(
    spark: SparkSession,
    inputs: FolderLike,
    *,
    books: str | None = None,
    now: datetime = defaults.REPORT_TIME,
    horizon_days: int = HORIZON_DAYS,
    stamp: Stamp | None = None,
) -> DataFrame:
    """Infer salary and rent frequencies and return their paid, missed and upcoming due dates.

    A series consists of payments with the same type and description (ignoring case and trailing
    spaces) on at least three dates. Its `frequency` is the one nearest to the lower median of the
    gaps between those dates. Due dates start at the first payment and extend `horizon_days` past
    today. A due date is `paid` if a payment falls before the next due date, `missed` if the next
    due date has arrived without one, and otherwise `due`. `expected_total` is the amount of the
    latest payment.

    The rows are persisted in the `expense_schedule` table. The job is idempotent.
    """
    if horizon_days < 0:
        raise ValueError("the schedule must reach at least to today")
    today = now.date()
    update_fn = partial(
        update_schedule, today=today, until=today + timedelta(days=horizon_days)
    )
    store = open_books(open_folder(spark, inputs), books, [EXPENSES])
    return store.update("schedule_expenses", update_fn, stamp).after.read(
        EXPENSE_SCHEDULE
    )
