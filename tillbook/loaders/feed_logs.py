"""Feed logs for incremental loads.

Some records can only be processed together with earlier ones. Each load therefore appends its input
to a log partitioned by day, and reads back only the days that its batch affects. The cost depends
on how late records arrive, not on the size of the log.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tillbook.books.transaction import Transaction
from tillbook.operators.joins import lookup_join
from tillbook.operators.merge import with_stored_row
from tillbook.operators.unions import union_by_name
from tillbook.schemas import (
    FINANCIAL_PAGE_LOG,
    INBOUND_POLL_LOG,
    INBOUND_SHIPMENTS,
    Table,
)
from tillbook.sources.financial_feed import PULL_KEY, latest_pulls


def union_with_logged_records(
    transaction: Transaction, log_table: Table, batch: DataFrame, lookback: DataFrame
) -> DataFrame:
    """Union the batch with each `lookback` key's logged records from its earliest `since` on."""
    if not transaction.base.folders(log_table):
        return batch
    keys = [name for name in lookback.columns if name != "since"]
    lookback = transaction.materialize(
        lookback.groupBy(keys).agg(F.min("since").alias("since"))
    )
    (earliest,) = lookback.agg(F.min("since")).first()
    if earliest is None:
        return batch
    recent_records = transaction.base.read_period(log_table, earliest)
    is_in_lookback = col(log_table.dated_by) >= col("since")
    logged_records = lookup_join(
        recent_records,
        lookback,
        keys,
        "left_semi",
        spread_by=log_table.key,
        condition=is_in_lookback,
    )
    return union_by_name([batch, logged_records])


def whole_pulls(transaction: Transaction, batch: DataFrame) -> DataFrame:
    """Log the batch's pages and return them with previously logged pages of the same pulls.

    The batch is also read back from the log, because a streaming micro-batch doesn't support
    column pruning.
    """
    batch = transaction.append_now(FINANCIAL_PAGE_LOG, batch)
    pulls = batch.select(*PULL_KEY, col("pulled_at").alias("since"))
    return union_with_logged_records(transaction, FINANCIAL_PAGE_LOG, batch, pulls)


def get_updated_pulls(
    transaction: Transaction, feed: DataFrame, state_table: Table
) -> DataFrame:
    """Return the feed's latest pulls that are new, or ahead of their `stored` row.

    Pulls are compared by pull time, then by page count.
    """
    stored = transaction.matching(state_table, feed.select("group_id"))
    stored_progress = struct("stored.pulled_at", "stored.page_count")
    is_updated = col("stored").isNull() | (
        struct("pulled_at", "page_count") > stored_progress
    )
    return with_stored_row(latest_pulls(feed), stored, ["group_id"]).filter(is_updated)


def union_with_later_polls(transaction: Transaction, batch: DataFrame) -> DataFrame:
    """Union the batch's inbound polls with the logged polls that apply after any of them.

    A late-arriving poll matters only if no later poll supersedes it, so these polls and the stored
    rows, which hold the last change, fully determine the result. Flushed polls apply last,
    regardless of their timestamp.
    """
    poll_times = batch.select("shipment_id", col("polled_at").alias("since"))
    shipment_ids = poll_times.select("shipment_id").distinct()
    stored = transaction.matching(
        INBOUND_SHIPMENTS, shipment_ids.toDF("ext_shipment_id")
    )
    flush_times = stored.select("ext_shipment_id", "flushed_from").dropna()
    flush_times = flush_times.toDF(*poll_times.columns).join(
        shipment_ids, "shipment_id", "left_semi"
    )
    return union_with_logged_records(
        transaction, INBOUND_POLL_LOG, batch, union_by_name([poll_times, flush_times])
    )
