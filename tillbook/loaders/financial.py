"""Jobs that load the settlement feed and report the results."""

from collections.abc import Collection, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, collect_set, explode

from tillbook.books.snapshot import Snapshot
from tillbook.books.store import Update
from tillbook.books.transaction import Transaction
from tillbook.functions.columns import fill_null
from tillbook.functions.ledger import group_month
from tillbook.functions.money import money
from tillbook.loaders.opening import open_books
from tillbook.loaders.settlements import group_start, plan_groups, replace_groups
from tillbook.operators.merge import Stamp, utc_now
from tillbook.operators.settlements import alias_group_id, with_group_totals
from tillbook.schemas import (
    CATALOG,
    EXPENSE_EVENTS,
    FINANCIAL_FEED,
    GROUPS,
    LEDGER,
    Table,
)
from tillbook.sources.financial_feed import latest_pulls
from tillbook.sources.tables import FolderLike, open_folder
from tillbook.sources.windows import resolve_feed_window
from tillbook.storage.layout import partition_of
from tillbook.storage.scratch import materialize
from tillbook.vocabulary import CLOSED_GROUP_STATUS

TABLES = (LEDGER, EXPENSE_EVENTS, GROUPS, CATALOG)


def _apply_pulls(
    transaction: Transaction,
    feed: DataFrame,
    pulls: DataFrame,
    force: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Load the given latest pulls and return the plan, which stays valid after the transaction."""
    plan = materialize(plan_groups(transaction, pulls, force))
    if strict and (quarantined := plan.filter(col("action") == "quarantined").first()):
        raise ValueError(
            f"settlement group {quarantined.group_id} is refused: {quarantined.quarantine}"
        )
    replace_groups(transaction, feed, plan)
    return plan


def _with_totals(
    groups: DataFrame, snapshot: Snapshot, months: Collection[str] | None = None
) -> DataFrame:
    def read_table(table: Table) -> DataFrame:
        if months is None:
            return snapshot.read(table)
        partitions = map(partition_of, snapshot.folders(table))
        return snapshot.read_all(
            table, {p for p in partitions if p.startswith(tuple(months))}
        )

    return with_group_totals(groups, read_table(LEDGER), read_table(EXPENSE_EVENTS))


def load_financial_events(
    spark: SparkSession,
    inputs: FolderLike,
    *,
    books: str | None = None,
    start: str | None = None,
    end: str | None = None,
    duration: str | None = None,
    reload: Sequence[str] | None = None,
    force: bool = False,
    strict: bool = False,
    now: datetime | None = None,
    stamp: Stamp | None = None,
) -> DataFrame:
    """Validate, classify and aggregate the feed, and atomically replace whole settlement groups.

    Args:
        start, end, duration: load only the groups that start in this window.
        reload: load only the groups with these ids.
        force: also replace groups that are closed or appear unchanged.
        strict: fail without loading anything if any group would be quarantined.

    Returns one row per stored or incoming group, with the action taken and its totals after the load.
    """
    folder = open_folder(spark, inputs)
    feed = folder.read(FINANCIAL_FEED)
    if reload is not None:
        feed = feed.filter(col("group_id").isin(*reload))
    pulls = latest_pulls(feed)
    if start or end or duration:
        window = resolve_feed_window(now or utc_now(), start, end, duration)
        pulls = pulls.filter(window.holds("event_start_dt"))
    load = partial(_apply_pulls, feed=feed, pulls=pulls, force=force, strict=strict)
    update = open_books(folder, books, TABLES).update("load_financial", load, stamp)

    groups = alias_group_id(update.after.read(GROUPS)).withColumnRenamed("id", "feg_id")
    actions = update.result.select("group_id", "action")
    return (
        _with_totals(groups, update.after)
        .join(actions, "group_id", "full")
        .select(
            "group_id",
            fill_null("action", "untouched").alias("action"),
            "processing_status",
            "total",
            fill_null("event_count", 0).alias("event_count"),
            money("event_total").alias("event_total"),
            fill_null("expense_count", 0).alias("expense_count"),
            money("expense_total").alias("expense_total"),
        )
    )


def _build_restatements(update: Update[DataFrame]) -> DataFrame:
    """Return each planned group's before and after totals, reading only the affected months."""
    start_times = update.result.select(
        explode(array("stored.event_start_dt", group_start()))
    )
    (months,) = start_times.agg(collect_set(group_month("col"))).first()
    groups = update.result.select("group_id", "action", "feg_id")
    before = _with_totals(groups, update.before, months).alias("before")
    after = _with_totals(groups.select("feg_id"), update.after, months).alias("after")
    metrics = {
        "events": "event_count",
        "selling_fees": "selling_fees",
        "total": "event_total",
        "expenses": "expense_total",
    }
    metric_columns = (
        col(f"{side}.{column}").alias(f"{name}_{side}")
        for name, column in metrics.items()
        for side in ("before", "after")
    )
    return before.join(after, "feg_id").select("group_id", "action", *metric_columns)


def reload_financial_groups(
    spark: SparkSession,
    inputs: FolderLike,
    *,
    books: str | None = None,
    group_ids: Sequence[str] | None = None,
    force: bool = True,
    stamp: Stamp | None = None,
) -> DataFrame:
    """Reload settlement groups that a normal run would skip, and return the restatements.

    Without `group_ids`, reloads every closed group that reappears in the feed.
    """
    folder = open_folder(spark, inputs)
    feed = folder.read(FINANCIAL_FEED)
    if group_ids is not None:
        feed = feed.filter(col("group_id").isin(*group_ids))

    def reload_groups(transaction: Transaction) -> DataFrame:
        pulls = latest_pulls(feed)
        if group_ids is None:
            closed_groups = transaction.read(GROUPS).filter(
                col("processing_status") == CLOSED_GROUP_STATUS
            )
            pulls = pulls.join(alias_group_id(closed_groups), "group_id", "left_semi")
        return _apply_pulls(transaction, feed, pulls, force)

    update = open_books(folder, books, TABLES).update(
        "reload_financial", reload_groups, stamp
    )
    return _build_restatements(update)
