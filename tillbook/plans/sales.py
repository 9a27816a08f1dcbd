"""Daily sales reports: gross amounts paid by buyers, across all event types.

Day boundaries follow the time zone in the `zone` option and default to UTC.
"""

from datetime import UTC, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, desc_nulls_last, row_number

from tillbook import defaults
from tillbook.functions.ledger import gross_sales
from tillbook.functions.money import money_sum
from tillbook.functions.times import truncate_to_date
from tillbook.schemas import LEDGER
from tillbook.sources.tables import TableSource, open_tables

TREND_DAYS = 30
ROLLING_WINDOW_ROWS = (7, 30)
TOP_DAYS = 50


def daily_sales(events: DataFrame) -> DataFrame:
    """Aggregate `event_count` and `sales` by `posted` date."""
    return events.groupBy(truncate_to_date("posted_dt").alias("posted")).agg(
        F.count("*").alias("event_count"), money_sum(gross_sales()).alias("sales")
    )


def sales_daily_rolling(
    spark: SparkSession,
    source: TableSource,
    *,
    now: datetime = defaults.REPORT_TIME,
    zone: str | None = None,
) -> DataFrame:
    """Return daily sales for the last 30 days, newest first, with rolling sums and averages.

    The rolling windows span 7 and 30 days with events, not calendar days. They are unpartitioned
    but process only one row per day, regardless of ledger size.
    """
    today = (
        now.replace(tzinfo=UTC).astimezone(ZoneInfo(zone)).date()
        if zone
        else now.date()
    )
    start = datetime.combine(today - timedelta(TREND_DAYS), time.min)
    events = open_tables(spark, source, zone).read_period(LEDGER, start)
    rolling_cols = {}
    for window_size in ROLLING_WINDOW_ROWS:
        window = Window.orderBy("posted").rowsBetween(
            1 - window_size, Window.currentRow
        )
        rolling_sum = F.sum("sales").over(window)
        rolling_cols[f"sum_{window_size}"] = rolling_sum
        rolling_cols[f"avg_{window_size}"] = rolling_sum.cast("double") / F.count(
            "*"
        ).over(window)
    return (
        daily_sales(events)
        .select("posted", "sales")
        .withColumns(rolling_cols)
        .orderBy(desc("posted"))
    )


def top_sales_days(
    spark: SparkSession,
    source: TableSource,
    *,
    count: int = TOP_DAYS,
    zone: str | None = None,
) -> DataFrame:
    """Rank the all-time top sales days. Undated events form one day; later dates win ties."""
    sort_order = [desc("sales"), desc_nulls_last("posted")]
    daily_totals = daily_sales(open_tables(spark, source, zone).read(LEDGER))
    top_days = daily_totals.orderBy(sort_order).limit(count)
    return top_days.select(
        row_number().over(Window.orderBy(sort_order)).alias("place"), "posted", "sales"
    )
