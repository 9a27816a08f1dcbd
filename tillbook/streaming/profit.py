"""Incrementally maintain the monthly profit report from ledger inserts and deletes.

Sums are updated with signed deltas. The distinct order count needs extra state, because an order
can have events in several groups. The books therefore store each order's number of costed events
per month, and the order count changes only when that number moves to or from zero.

Cost changes are handled the same way: events for the affected SKUs and days are retracted at the
old costs and added back at the new ones.
"""

from datetime import date, datetime, time, timedelta
from hashlib import sha256
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_date, struct

from tillbook.books.snapshot import Snapshot
from tillbook.books.transaction import Transaction
from tillbook.functions.columns import fill_null
from tillbook.functions.ledger import sum_amounts_except, cost_of_goods
from tillbook.functions.money import cents, money
from tillbook.functions.times import truncate_to_date, truncate_to_month
from tillbook.loaders.settlements import LedgerRules
from tillbook.operators.costing import covers_day, join_costs, get_recosted_periods
from tillbook.operators.joins import lookup_join
from tillbook.operators.unions import union_by_name
from tillbook.plans.profit import GROSS_PROFIT_COMPONENTS, build_monthly_statement
from tillbook.schemas import (
    EXPENSES,
    FINANCIAL_FEED,
    LEDGER,
    MONTHLY_ORDERS,
    MONTHLY_REPORT,
    OPENING_REPORT,
    REPORTED_COSTS,
    SKU_COSTS,
)
from tillbook.sources.tables import FolderLike, open_folder
from tillbook.storage.layout import Layout, get_candidate_partitions
from tillbook.streaming.ledger import follow_pulls, acquire_ledger_ownership
from tillbook.streaming.runner import FILES_PER_BATCH, await_streams, start_stream

REPORT_RULES = LedgerRules(keeper="monthly_pl")

# Progress key for the digest of the costs and expenses that the report currently reflects.
INPUTS_DIGEST_KEY = "monthly_pl/inputs"

COUNT_COLUMNS = ("order_count", "unit_count")
GROSS_PROFIT_MEASURES = (*COUNT_COLUMNS, *GROSS_PROFIT_COMPONENTS)


def _compute_inputs_digest(snapshot: Snapshot) -> str:
    """Return a hash that changes on every write to the costs or expenses table."""
    folders = [
        snapshot.folders(table) + snapshot.changes(table)
        for table in (SKU_COSTS, EXPENSES)
    ]
    return sha256(str(folders).encode()).hexdigest()


def _to_signed_deltas(removed: DataFrame, added: DataFrame) -> DataFrame:
    return union_by_name(
        [removed.withColumn("sign", lit(-1)), added.withColumn("sign", lit(1))]
    )


def _compute_order_deltas(
    transaction: Transaction, events: DataFrame, costs: DataFrame
) -> DataFrame:
    """Aggregate signed deltas per month and order, with amounts in cents.

    Either `events` or `costs` must have a `sign` column.
    """
    amounts = map(
        cents,
        ("product_charges", sum_amounts_except("product_charges"), cost_of_goods()),
    )
    measures = {"event_count": lit(1), "unit_count": col("quantity")}
    measures |= dict(zip(GROSS_PROFIT_COMPONENTS, amounts, strict=True))
    sign = col("sign").cast("bigint")
    return transaction.materialize(
        join_costs(events, costs)
        .groupBy(truncate_to_month("posted_dt").alias("period"), "source_order_id")
        .agg(*(F.sum(sign * value).alias(name) for name, value in measures.items()))
    )


def _build_report(transaction: Transaction, *measure_dfs: DataFrame) -> DataFrame:
    """Sum the measures by `period` and build the report, dropping months without orders."""
    months = (
        union_by_name(measure_dfs)
        .groupBy("period")
        .agg(*(F.sum(name).alias(name) for name in GROSS_PROFIT_MEASURES))
    )
    months_with_orders = months.filter(col("order_count") > 0)
    return build_monthly_statement(
        months_with_orders, transaction.base.read(EXPENSES), *COUNT_COLUMNS
    )


def _report_to_measures(report: DataFrame) -> DataFrame:
    column_pairs = zip(
        ("product_sales", "selling_fees", "cogs"), GROSS_PROFIT_COMPONENTS, strict=True
    )
    period = make_date("year", "month", lit(1)).alias("period")
    return report.select(
        period,
        *COUNT_COLUMNS,
        *(cents(column).alias(measure) for column, measure in column_pairs),
    )


def _sync_costs(transaction: Transaction) -> DataFrame:
    costs = transaction.base.read(SKU_COSTS)
    transaction.overwrite(REPORTED_COSTS, costs)
    transaction.record_progress(
        INPUTS_DIGEST_KEY, _compute_inputs_digest(transaction.base)
    )
    return costs


def open_report(transaction: Transaction) -> None:
    """Initialize the report and the per-order event counts from the full ledger."""
    events = transaction.read(LEDGER).withColumn("sign", lit(1))
    orders = _compute_order_deltas(transaction, events, _sync_costs(transaction))
    transaction.overwrite(
        MONTHLY_ORDERS, orders, layout=Layout.for_rows(MONTHLY_ORDERS, orders)
    )
    report = _build_report(transaction, orders.withColumn("order_count", lit(1)))
    report = transaction.materialize(report)
    for table in (OPENING_REPORT, MONTHLY_REPORT):
        transaction.overwrite(table, report)


def _update_order_counts(transaction: Transaction, deltas: DataFrame) -> DataFrame:
    """Upsert the per-order event counts and return each order's `order_count` delta."""
    join_key = list(MONTHLY_ORDERS.key)
    deltas = deltas.filter(col("event_count") != 0).select(*MONTHLY_ORDERS.columns)
    partitions = get_candidate_partitions(MONTHLY_ORDERS, deltas)
    stored_counts = transaction.matching(
        MONTHLY_ORDERS, deltas.select(join_key), partitions
    )
    updated_counts = (
        deltas.join(
            stored_counts.withColumnRenamed("event_count", "before"), join_key, "left"
        )
        .fillna(0, "before")
        .withColumn("event_count", col("before") + col("event_count"))
    )
    transaction.upsert(MONTHLY_ORDERS, updated_counts)

    def has_events(count_col: str) -> Column:
        return (col(count_col) > 0).cast("bigint")

    order_count_delta = has_events("event_count") - has_events("before")
    return updated_counts.select("period", order_count_delta.alias("order_count"))


def _apply_report_deltas(
    transaction: Transaction, events: DataFrame, costs: DataFrame
) -> None:
    deltas = _compute_order_deltas(transaction, events, costs)
    current_measures = _report_to_measures(transaction.read(MONTHLY_REPORT))
    report = _build_report(
        transaction, current_measures, deltas, _update_order_counts(transaction, deltas)
    )
    transaction.overwrite(MONTHLY_REPORT, report)


def update_report(transaction: Transaction, batch: DataFrame) -> None:
    """Load a batch of pages and apply the resulting ledger deletes and inserts to the report."""
    change = follow_pulls(transaction, batch, REPORT_RULES)
    events = _to_signed_deltas(
        *(df.select(*LEDGER.columns) for df in (change.removed, change.admitted))
    )
    _apply_report_deltas(transaction, events, transaction.read(REPORTED_COSTS))


def _read_events_in_periods(transaction: Transaction, periods: DataFrame) -> DataFrame:
    """Read the events within their SKU's period, pruning days outside the overall date range."""
    min_date, max_date = periods.agg(
        F.min("start_date"), F.max(fill_null("end_date", date.max))
    ).first()
    if min_date is None:
        return transaction.read(LEDGER, ())
    end = (
        None
        if max_date == date.max
        else datetime.combine(max_date, time.min) + timedelta(days=1)
    )
    ledger = transaction.base.read_period(
        LEDGER, datetime.combine(min_date, time.min), end
    )
    in_period = covers_day(truncate_to_date("posted_dt"))
    return lookup_join(
        ledger, periods, ["sku"], "left_semi", spread_by=["id"], condition=in_period
    )


def recost_report(transaction: Transaction) -> None:
    """Apply the current costs and expenses, rereading only the days whose costs changed."""
    old_costs = transaction.read(REPORTED_COSTS)
    new_costs = _sync_costs(transaction)
    cost_deltas = transaction.materialize(
        _to_signed_deltas(
            old_costs.exceptAll(new_costs), new_costs.exceptAll(old_costs)
        )
    )
    events = _read_events_in_periods(
        transaction, transaction.materialize(get_recosted_periods(cost_deltas))
    )
    _apply_report_deltas(transaction, events, cost_deltas)


def maintain_monthly_pl(
    spark: SparkSession,
    inputs: FolderLike,
    *,
    books: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update `monthly_pl` as pulls replace settlement groups, and return the report.

    The `monthly_report` table is committed atomically with the ledger. `order_change` and
    `net_income_change` compare each month with the stream's initial report. When other jobs load
    costs or expenses into the same books, the report is updated in a separate version.
    """
    folder = open_folder(spark, inputs)
    pages = folder.read_stream(FINANCIAL_FEED, files_per_batch)
    store = acquire_ledger_ownership(
        folder, books, REPORT_RULES, open_report, (SKU_COSTS, EXPENSES)
    )
    lock, last_checked_version = Lock(), None

    def recost_if_inputs_changed() -> None:
        nonlocal last_checked_version
        if (version := store.latest_version()) != last_checked_version:
            last_checked_version, latest_snapshot = version, store.snapshot(version)
            if latest_snapshot.manifest.progress[
                INPUTS_DIGEST_KEY
            ] != _compute_inputs_digest(latest_snapshot):
                with lock:
                    store.update("recost_monthly_pl", recost_report)

    query = start_stream(store, REPORT_RULES.keeper, pages, update_report, every, lock)
    await_streams([query], recost_if_inputs_changed)

    snapshot, key = store.snapshot(), list(MONTHLY_REPORT.key)
    opening_report = snapshot.read(OPENING_REPORT).select(
        *key, struct("*").alias("opening")
    )

    def diff_from_opening(name: str) -> Column:
        return col(name) - fill_null(f"opening.{name}", 0)

    return (
        snapshot.read(MONTHLY_REPORT)
        .join(opening_report, key, "left")
        .withColumn("order_change", diff_from_opening("order_count"))
        .withColumn("net_income_change", money(diff_from_opening("net_income")))
        .drop("opening")
        .orderBy(key)
    )
