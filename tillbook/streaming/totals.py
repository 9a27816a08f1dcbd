"""Running totals over streams of ledger events and order polls.

Events can arrive weeks late and must all be counted, so no watermark could safely evict a total.
The totals are therefore stored in the books rather than in Spark's state store, and each
micro-batch increments the totals for the keys it contains.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct

from tillbook.books.transaction import Transaction
from tillbook.functions.columns import sum_columns, fill_null
from tillbook.functions.ledger import BUYER_CHARGES, BUYER_TAXES, cost_of_goods
from tillbook.functions.money import money_sum
from tillbook.functions.times import truncate_to_date, format_month, truncate_to_month
from tillbook.loaders.opening import get_books
from tillbook.operators.costing import (
    has_earlier_match,
    join_costs,
    uncosted_events,
    with_prior_coverage,
)
from tillbook.operators.joins import join_on
from tillbook.operators.merge import with_stored_row
from tillbook.operators.unions import union_by_name
from tillbook.plans.sales import daily_sales
from tillbook.schemas import (
    AMOUNTS,
    DAILY_SALES,
    LEDGER,
    ORDER_COUNTS,
    ORDER_FEED,
    ORDER_STATES,
    POLL_ORDER,
    SKU_COSTS,
    SKU_MARGINS,
    UNCOSTED_ALERTS,
    Table,
)
from tillbook.sources.order_feed import get_latest_orders
from tillbook.sources.tables import FolderLike, open_folder
from tillbook.storage.layout import get_candidate_partitions
from tillbook.storage.scratch import materialize
from tillbook.streaming.runner import FILES_PER_BATCH, await_streams, start_stream


def _increment_totals(
    transaction: Transaction, table: Table, deltas: DataFrame
) -> None:
    """Add deltas (one row per key) to the table's totals, reading only the affected partitions."""
    partitions = None
    if table.partition_by and transaction.base.has(table):
        deltas = transaction.materialize(deltas)
        partitions = get_candidate_partitions(table, deltas)
    stored = transaction.matching(table, deltas.select(*table.key), partitions)
    previous_totals = stored.select(
        *table.key, struct(*table.value_columns).alias("before")
    )
    totals = join_on(
        deltas, previous_totals, table.key, "left", null_safe=True
    ).withColumns(
        {
            name: fill_null(name, 0) + fill_null(f"before.{name}", 0)
            for name in table.value_columns
        }
    )
    transaction.upsert(table, totals)


def stream_daily_sales(
    spark: SparkSession,
    inputs: FolderLike,
    *,
    books: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain daily sales totals from ledger events and return them when the stream stops."""
    events = (
        open_folder(spark, inputs)
        .read_stream(LEDGER, files_per_batch)
        .filter(col("posted_dt").isNotNull())
        .select("posted_dt", *BUYER_CHARGES, *BUYER_TAXES)
    )

    def apply_batch(transaction: Transaction, batch: DataFrame) -> None:
        _increment_totals(transaction, DAILY_SALES, daily_sales(batch))

    target = get_books(spark, books)
    await_streams([start_stream(target, "daily_sales", events, apply_batch, every)])
    return target.snapshot().read(DAILY_SALES)


def _compute_margin_deltas(events: DataFrame, costs: DataFrame) -> DataFrame:
    """Aggregate events that have a posting date into margin deltas by month and SKU.

    Each event is counted once, but its amounts are summed once per matching cost row.
    """
    return (
        join_costs(events, costs, "left")
        .groupBy(truncate_to_month("posted_dt").alias("month"), "sku")
        .agg(
            count_if(~has_earlier_match()).alias("event_count"),
            count_if(col("cost").isNull()).alias("uncosted_count"),
            money_sum(cost_of_goods()).alias("cogs"),
            money_sum(col("amount") + cost_of_goods()).alias("net_income"),
        )
        .withColumn("month", format_month("month"))
    )


def stream_sku_margins(
    spark: SparkSession,
    inputs: FolderLike,
    *,
    books: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain monthly SKU margins from ledger events and return them when the stream stops.

    Costs are snapshotted when the stream starts. Events with no matching cost are appended to an
    alert table in the same transaction.
    """
    folder = open_folder(spark, inputs)
    costs = materialize(with_prior_coverage(folder.read(SKU_COSTS)))
    events = (
        folder.read_stream(LEDGER, files_per_batch)
        .filter(col("posted_dt").isNotNull())
        .select(
            *UNCOSTED_ALERTS.columns,
            "event_type",
            "quantity",
            sum_columns(AMOUNTS).alias("amount"),
        )
    )

    def apply_batch(transaction: Transaction, batch: DataFrame) -> None:
        transaction.append(UNCOSTED_ALERTS, uncosted_events(batch, costs))
        _increment_totals(
            transaction, SKU_MARGINS, _compute_margin_deltas(batch, costs)
        )

    target = get_books(spark, books)
    await_streams([start_stream(target, "sku_margins", events, apply_batch, every)])
    return target.snapshot().read(SKU_MARGINS)


def apply_order_polls(transaction: Transaction, feed: DataFrame) -> None:
    """Upsert new and updated orders and adjust the counts, retracting any previous state."""
    orders = get_latest_orders(feed, "order_status", "order_total.amount")
    stored = transaction.matching(ORDER_STATES, feed.select("order_id"))
    stored_poll = struct(*(f"stored.{name}" for name in POLL_ORDER))
    changed_orders = transaction.materialize(
        with_stored_row(
            orders.withColumn("purchase_day", truncate_to_date("purchased_at")),
            stored,
            ["order_id"],
        )
        .filter(col("stored").isNull() | (struct(*POLL_ORDER) > stored_poll))
        .select(*ORDER_STATES.columns, "stored")
    )
    transaction.upsert(ORDER_STATES, changed_orders)

    additions = changed_orders.withColumn("sign", lit(1))
    retractions = changed_orders.dropna(subset="stored").select(
        "stored.*", lit(-1).alias("sign")
    )
    deltas = (
        union_by_name([additions, retractions])
        .groupBy(*ORDER_COUNTS.key)
        .agg(
            F.sum("sign").alias("order_count"),
            F.sum(col("sign") * col("amount")).alias("order_value"),
        )
    )
    _increment_totals(transaction, ORDER_COUNTS, deltas)


def stream_order_status(
    spark: SparkSession,
    inputs: FolderLike,
    *,
    books: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain order counts by purchase day and status and return them when the stream stops."""
    polls = (
        open_folder(spark, inputs)
        .read_stream(ORDER_FEED, files_per_batch)
        .drop("items_xml")
    )
    target = get_books(spark, books)
    await_streams(
        [start_stream(target, "order_status", polls, apply_order_polls, every)]
    )
    return target.snapshot().read(ORDER_COUNTS).filter(col("order_count") > 0)
