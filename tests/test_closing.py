"""Tests that each sales day is closed once and late-arriving events become corrections."""

import pytest

from tests.rows import at, day, event
from tillbook import schemas
from tillbook.streaming.closing import close_sales_days
from tillbook.streaming.totals import stream_daily_sales


@pytest.fixture
def arrive(harsh_spark, inputs, books_folder):
    """Return a function that appends sales and runs the stream. Each sale's amount is its ID."""

    def run_stream(sales, **options):
        events = [
            event(n, "A", posted, product_charges=n) for n, posted in sales.items()
        ]
        input_dir = inputs({schemas.LEDGER: events})
        return close_sales_days(harsh_spark, input_dir, books=books_folder, **options)

    return run_stream


def test_null_dates_close_no_days_and_grace_period_cannot_change(arrive):
    assert arrive({1: None}).isEmpty()
    with pytest.raises(ValueError, match="another grace period"):
        arrive({}, grace_hours=1)
