"""Streaming jobs for complete settlement pulls: a per-pull change history and a ledger load."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    lag,
    lit,
    struct,
    when,
)

from tillbook.books.transaction import Transaction
from tillbook.functions.columns import fill_null
from tillbook.functions.money import money, money_sum
from tillbook.loaders import financial
from tillbook.loaders.opening import get_books, open_books
from tillbook.loaders.settlements import load_latest_pulls
from tillbook.operators.joins import lookup_join
from tillbook.operators.merge import with_stored_row
from tillbook.operators.settlements import (
    EVENT_KEY,
    alias_group_id,
    build_ledger_rows,
    with_group_totals,
)
from tillbook.operators.unions import union_by_name
from tillbook.schemas import (
    AMOUNTS,
    EXPENSE_EVENTS,
    GROUPS,
    HELD_LEDGER_PAGES,
    HELD_LEDGER_PULLS,
    HELD_PAGES,
    HELD_PULLS,
    LEDGER,
    PULL_HISTORY,
    PULL_LINES,
)
from tillbook.sources.financial_feed import PULL_KEY, get_pages_for_pulls
from tillbook.sources.tables import FolderLike, open_folder
from tillbook.storage.layout import get_candidate_partitions
from tillbook.streaming.holding import GAP_SECONDS, PullBuffer
from tillbook.streaming.runner import FILES_PER_BATCH, await_streams

LINE_COUNT_COLUMNS = ("line_count", "added", "withdrawn", "restated")
GROUP_TOTAL_COLUMNS = ("event_count", "event_total", "expense_count", "expense_total")


def _build_pull_lines(pages: DataFrame) -> DataFrame:
    """Build ledger rows for each pull independently."""
    lines = build_ledger_rows(pages.withColumn("group_id", struct(*PULL_KEY)))
    return (
        lines.withColumnRenamed("group_id", "pull").select("pull.*", "*").drop("pull")
    )


def _diff_pulls(lines: DataFrame, pulls: DataFrame) -> DataFrame:
    """Build history rows by diffing each pull's lines against those of its `previous` pull."""
    diff_sides = pulls.select(
        "group_id",
        col("pulled_at").alias("compared"),
        explode(array_compact(array("pulled_at", "previous"))).alias("pulled_at"),
    )
    values = struct("quantity", *AMOUNTS, "total")
    is_current = expr("pulled_at = compared")
    current, previous = col("own"), col("former")
    diff_stats = (
        lookup_join(lines, diff_sides, PULL_KEY, spread_by=EVENT_KEY)
        .groupBy(*EVENT_KEY, "compared")
        .agg(
            F.max(when(is_current, values)).alias("own"),
            F.max(when(~is_current, values)).alias("former"),
        )
        .groupBy("group_id", col("compared").alias("pulled_at"))
        .agg(
            count(current).alias("line_count"),
            money_sum("own.total").alias("event_total"),
            count_if(previous.isNull()).alias("added"),
            count_if(current.isNull()).alias("withdrawn"),
            count_if(current != previous).alias("restated"),
        )
    )
    history = pulls.join(diff_stats, list(PULL_KEY), "left").fillna(
        0, list(LINE_COUNT_COLUMNS)
    )
    return history.withColumn("event_total", money("event_total"))


def _get_pulls_to_compare(due_pulls: DataFrame, history: DataFrame) -> DataFrame:
    """Return the pulls due for publishing and their successors, each with its `previous` pull.

    A group is pulled at most once per poll while it is open, which bounds its window partition.
    """
    published = history.join(
        due_pulls.select("group_id").distinct(), "group_id", "left_semi"
    )
    window = Window.partitionBy("group_id").orderBy("pulled_at")
    return (
        union_by_name(
            [
                due_pulls.withColumn("is_due", lit(True)),
                published.select(*due_pulls.columns),
            ]
        )
        .groupBy(*PULL_KEY)
        .agg(F.max("page_count").alias("page_count"), bool_or("is_due").alias("is_due"))
        .withColumn("previous", lag("pulled_at").over(window))
        .withColumn("follows_due", lag("is_due").over(window))
        .filter("is_due OR follows_due")
    )


def publish_pulls(
    transaction: Transaction, complete: DataFrame, pages: DataFrame
) -> None:
    """Publish pulls that have new pages, and recompute the diffs for them and their successors."""
    history = transaction.matching(PULL_HISTORY, complete.select("group_id"))
    has_new_pages = col("page_count") > fill_null("stored.page_count", 0)
    due_pulls = (
        with_stored_row(complete, history, PULL_KEY)
        .filter(has_new_pages)
        .drop("stored")
    )
    pulls_to_compare = transaction.materialize(
        _get_pulls_to_compare(due_pulls, history)
    )
    due_pulls = pulls_to_compare.filter("is_due").select(*PULL_KEY)

    lines = transaction.materialize(
        _build_pull_lines(get_pages_for_pulls(pages, due_pulls))
    )
    republished = due_pulls.join(history, list(PULL_KEY), "left_semi")
    transaction.replace(
        PULL_LINES, due_pulls, lines, get_candidate_partitions(PULL_LINES, republished)
    )
    diff_sides = pulls_to_compare.withColumn(
        "pulled_at", explode(array("pulled_at", "previous"))
    )
    stored_lines = transaction.read(
        PULL_LINES, get_candidate_partitions(PULL_LINES, diff_sides)
    )
    unchanged_lines = lookup_join(
        stored_lines, due_pulls, PULL_KEY, "left_anti", spread_by=EVENT_KEY
    )
    transaction.upsert(
        PULL_HISTORY,
        _diff_pulls(union_by_name([lines, unchanged_lines]), pulls_to_compare),
    )


def stream_whole_pulls(
    spark: SparkSession,
    inputs: FolderLike,
    *,
    books: str | None = None,
    gap_seconds: float = GAP_SECONDS,
    input_ends: bool = True,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Publish each settlement pull once it is complete, and return the pull history.

    A pull's lines are written to `pull_lines` atomically. Its row in `pull_history` counts the
    lines `added`, `withdrawn` and `restated` since the group's previous pull. A late page causes
    its pull to be republished, and an out-of-order pull is inserted at its chronological position
    in the history. Duplicate pages are counted once.

    Args:
        gap_seconds: how long a pull must go without a new page to be considered complete.
        input_ends: whether the available files are the end of the input, in which case all
            buffered pulls are published. Otherwise a later run publishes them once they time out.
    """
    buffer = PullBuffer(
        "whole_pulls", HELD_PAGES, HELD_PULLS, publish_pulls, gap_seconds
    )
    store = get_books(spark, books)
    await_streams(
        [buffer.start(store, open_folder(spark, inputs), files_per_batch, every)]
    )
    if input_ends and not every:
        store.update(buffer.job, buffer.release_all)
    return store.snapshot().read(PULL_HISTORY)


def build_ledger_pull_buffer(gap_seconds: float) -> PullBuffer:
    """Build a buffer that loads complete pulls into the ledger using the normal load rules."""

    def load_pulls(
        transaction: Transaction, complete: DataFrame, pages: DataFrame
    ) -> None:
        load_latest_pulls(
            transaction, transaction.materialize(get_pages_for_pulls(pages, complete))
        )

    return PullBuffer(
        "whole_pull_loads",
        HELD_LEDGER_PAGES,
        HELD_LEDGER_PULLS,
        load_pulls,
        gap_seconds,
    )


def load_whole_pulls(
    spark: SparkSession,
    inputs: FolderLike,
    *,
    books: str | None = None,
    gap_seconds: float = GAP_SECONDS,
    input_ends: bool = True,
    every: str | None = None,
) -> DataFrame:
    """Load settlement pulls only once they are complete, and return the totals per group.

    Reports never see a partial settlement, and a pull quarantined because of any of its pages never
    enters the ledger. Pulls that complete in the same batch are loaded as in a single
    `load_financial_events` run. A page that arrives after the timeout still completes or reverts
    its pull. See `stream_whole_pulls` for the options.
    """
    folder = open_folder(spark, inputs)
    buffer = build_ledger_pull_buffer(gap_seconds)
    store = open_books(folder, books, financial.TABLES)
    await_streams([buffer.start(store, folder, None, every)])
    if input_ends and not every:
        store.update(buffer.job, buffer.release_all)
    groups, *event_dfs = map(store.snapshot().read, (GROUPS, LEDGER, EXPENSE_EVENTS))
    totals = with_group_totals(
        alias_group_id(groups).withColumnRenamed("id", "feg_id"), *event_dfs
    )
    return totals.select("group_id", "processing_status", "total", *GROUP_TOTAL_COLUMNS)
