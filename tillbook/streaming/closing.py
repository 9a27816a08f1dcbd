"""Close each sales day exactly once and record late events as corrections.

Open days are windows in Spark's state store. The watermark lags the maximum event time by the grace
period; once it passes the end of a day, Spark emits that window and evicts its state. Spark would
silently drop later events for that day, so the raw events are also unioned with the aggregate.
Events for closed days are stored as corrections, and the rest update the open days' running totals.
"""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    date_add,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
    window,
)

from tillbook.books.snapshot import Snapshot
from tillbook.books.transaction import Transaction
from tillbook.functions.columns import first_match, fill_null
from tillbook.functions.ledger import gross_sales
from tillbook.functions.money import cents, from_cents, money, money_sum
from tillbook.functions.times import (
    timestamp_literal,
    truncate_to_date,
    seconds_between,
)
from tillbook.loaders.opening import get_books
from tillbook.operators.unions import union_by_name
from tillbook.schemas import CLOSED_DAYS, LEDGER, OPEN_DAYS, SALES_CORRECTIONS
from tillbook.sources.tables import FolderLike, open_folder
from tillbook.streaming.runner import (
    FILES_PER_BATCH,
    await_streams,
    start_stream,
    with_watermark_settings,
)

JOB_NAME = "sales_days"
GRACE_HOURS = 48

# Progress keys for the maximum `posted_dt` seen so far and the grace period in use.
MAX_EVENT_TIME_KEY = f"{JOB_NAME}/newest_event"
GRACE_HOURS_KEY = f"{JOB_NAME}/grace_hours"

# Spark's watermark starts at 1970 and would drop older events, so measure event time from here.
TIME_ORIGIN = datetime.min


def _window_to_day(window_col: str) -> Column:
    days = unix_seconds(f"{window_col}.start") / timedelta(days=1).total_seconds()
    return date_add(
        truncate_to_date(timestamp_literal(TIME_ORIGIN)), days.cast("int")
    ).alias("posted")


def emit_events_and_day_closures(ledger: DataFrame, grace_hours: int) -> DataFrame:
    """Emit each dated event with its sales in `cents`, plus a null-`id` row when a day closes."""
    events = ledger.filter(col("posted_dt").isNotNull()).select(
        "id",
        "posted_dt",
        truncate_to_date("posted_dt").alias("posted"),
        cents(gross_sales()).alias("cents"),
    )
    event_time = timestamp_seconds(
        seconds_between(timestamp_literal(TIME_ORIGIN), "posted_dt")
    )
    closed_days = (
        events.withColumn("event_time", event_time)
        .withWatermark("event_time", f"{grace_hours} hours")
        .groupBy(window("event_time", "1 day"))
        .agg(count("*").alias("event_count"), F.sum("cents").alias("cents"))
        .select(_window_to_day("window"), "event_count", "cents")
    )
    return events.unionByName(closed_days, allowMissingColumns=True)


def _with_late_only_days(
    transaction: Transaction, closed_days: DataFrame, late_events: DataFrame
) -> DataFrame:
    """Add a closed row with zero totals for each day whose first event arrived late."""
    known_days = union_by_name(
        df.select("posted") for df in (transaction.read(CLOSED_DAYS), closed_days)
    )
    late_only_days = (
        late_events.select("posted").distinct().join(known_days, "posted", "left_anti")
    )
    return union_by_name(
        [
            closed_days,
            late_only_days.withColumns(dict.fromkeys(("event_count", "sales"), lit(0))),
        ]
    )


def book_days(transaction: Transaction, batch: DataFrame, grace_hours: int) -> None:
    """Append a batch's closed days and late events, and update the open days' totals.

    An event is late if the watermark had passed the end of its day before this batch.
    """
    is_late = lit(False)
    if max_event_time := transaction.progress(MAX_EVENT_TIME_KEY):
        watermark = datetime.fromisoformat(max_event_time) - timedelta(
            hours=grace_hours
        )
        is_late = col("posted") < truncate_to_date(timestamp_literal(watermark))
    kind = first_match(
        {"closed": col("event_count").isNotNull(), "late": is_late}, "open"
    )

    # Evaluating the batch updates Spark's state store, so materialize it to evaluate it only once.
    batch_totals = transaction.materialize(
        batch.groupBy(
            kind.alias("kind"), "posted", when(is_late, col("id")).alias("id")
        ).agg(
            F.sum(fill_null("event_count", 1)).alias("event_count"),
            from_cents(F.sum("cents")).alias("sales"),
            F.max("posted_dt").alias("posted_dt"),
        )
    )
    closed_days, late_events, on_time = (
        batch_totals.filter(col("kind") == k) for k in ("closed", "late", "open")
    )
    transaction.append(
        CLOSED_DAYS, _with_late_only_days(transaction, closed_days, late_events)
    )
    transaction.append(SALES_CORRECTIONS, late_events)
    sum_exprs = (F.sum(name).alias(name) for name in OPEN_DAYS.value_columns)
    running_totals = (
        union_by_name([transaction.read(OPEN_DAYS), on_time])
        .groupBy("posted")
        .agg(*sum_exprs)
    )
    transaction.overwrite(
        OPEN_DAYS, running_totals.join(closed_days, "posted", "left_anti")
    )

    event_times = filter(
        None,
        (
            max_event_time,
            batch_totals.agg(F.max("posted_dt").cast("string")).first()[0],
        ),
    )
    transaction.record_progress(
        MAX_EVENT_TIME_KEY, max(event_times, key=datetime.fromisoformat, default=None)
    )
    transaction.record_progress(GRACE_HOURS_KEY, grace_hours)


def sales_days(snapshot: Snapshot) -> DataFrame:
    """Return each day's booked totals and corrections as of the given snapshot."""
    closed_days = snapshot.read(CLOSED_DAYS).withColumn("closed", lit(True))
    all_days = union_by_name([closed_days, snapshot.read(OPEN_DAYS)])
    corrections = snapshot.read(SALES_CORRECTIONS).select(
        truncate_to_date("posted_dt").alias("posted"), col("sales").alias("correction")
    )
    by_day = union_by_name([all_days, corrections]).groupBy("posted")
    return by_day.agg(
        fill_null(bool_or("closed"), False).alias("closed"),
        (fill_null(F.sum("event_count"), 0) + count("correction")).alias("event_count"),
        money(money_sum("sales") + money_sum("correction")).alias("sales"),
        fill_null(F.sum("event_count"), 0).alias("booked_count"),
        money_sum("sales").alias("booked_sales"),
        count("correction").alias("correction_count"),
        money_sum("correction").alias("correction_sales"),
    )


def close_sales_days(
    spark: SparkSession,
    inputs: FolderLike,
    *,
    books: str | None = None,
    grace_hours: int = GRACE_HOURS,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Close each sales day exactly once, record late events as corrections, and return all days.

    A day is `closed` once the stream sees an event dated at least `grace_hours` after the day's
    end. Its row in `closed_sales_days` is immutable. Any event that arrives afterwards, however
    late, is appended to `sales_corrections`. Booked totals and corrections sum to the day's
    `event_count` and `sales`; only the split between them depends on arrival order. Events with a
    null `posted_dt` are excluded.
    """
    store = get_books(spark, books)
    if (
        store.snapshot().manifest.progress.get(GRACE_HOURS_KEY, grace_hours)
        != grace_hours
    ):
        raise ValueError(f"{store.root} closes its days with another grace period")
    folder = with_watermark_settings(open_folder(spark, inputs))
    stream = emit_events_and_day_closures(
        folder.read_stream(LEDGER, files_per_batch), grace_hours
    )
    process_batch = partial(book_days, grace_hours=grace_hours)
    await_streams([start_stream(store, JOB_NAME, stream, process_batch, every)])
    return sales_days(store.snapshot())
