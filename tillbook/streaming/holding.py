"""Buffer the pages of a settlement pull until the pull is complete.

The feed does not include a page count, so a pull is considered complete after an inactivity
timeout. Spark's state store holds one session window per in-progress pull. The pages themselves are
buffered in a log table, which keeps the state small regardless of pull size.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, current_timestamp, session_window
from pyspark.sql.streaming import StreamingQuery

from tillbook.books.store import Books
from tillbook.books.transaction import Transaction
from tillbook.functions.columns import fill_null
from tillbook.operators.unions import union_by_name
from tillbook.schemas import FINANCIAL_FEED, Table
from tillbook.sources.financial_feed import PULL_KEY
from tillbook.sources.tables import TableFolder
from tillbook.storage.layout import get_candidate_partitions
from tillbook.streaming.runner import start_stream, with_watermark_settings

GAP_SECONDS = 120

# Receives the complete pulls with their `page_count`, and a superset of their pages.
ReleaseCallback = Callable[[Transaction, DataFrame, DataFrame], object]


def emit_pages_and_timeouts(pages: DataFrame, gap_seconds: float) -> DataFrame:
    """Emit each page with its `arrived_at`, plus a null-`page_id` row when a pull times out.

    The timeout row carries the arrival time of the session's last page. Arrival time is the
    micro-batch timestamp, so pages are never late. The watermark only advances when rows arrive,
    so a heartbeat row is added to every batch.
    """
    heartbeats = pages.sparkSession.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    arrivals = (
        pages.select(*PULL_KEY)
        .unionByName(heartbeats, allowMissingColumns=True)
        .select(*PULL_KEY, current_timestamp().alias("arrived_at"))
    )
    timeouts = (
        arrivals.withWatermark("arrived_at", "0 seconds")
        .groupBy(*PULL_KEY, session_window("arrived_at", f"{gap_seconds:f} seconds"))
        .agg(F.max("arrived_at").alias("arrived_at"))
        .drop("session_window")
    )
    timestamped_pages = pages.withColumn("arrived_at", current_timestamp())
    return timestamped_pages.unionByName(timeouts, allowMissingColumns=True)


@dataclass(frozen=True)
class PullBuffer:
    """A settlement feed stream that buffers pages and releases only complete pulls.

    Attributes:
        job: the stream's job name in the books.
        log: the table that stores the buffered pages.
        waiting: the table of pending pulls, each with the arrival time of its latest page.
        release: the callback for complete pulls. It must be idempotent, because any later page,
            even a duplicate, causes its pull to be released again.
        gap_seconds: how long a pull must go without a new page to be considered complete.
    """

    job: str
    log: Table
    waiting: Table
    release: ReleaseCallback
    gap_seconds: float = GAP_SECONDS

    def __post_init__(self):
        if self.gap_seconds <= 0:
            raise ValueError("the gap that ends a pull must be longer than 0 seconds")

    def start(
        self,
        books: Books,
        inputs: TableFolder,
        files_per_batch: int | None,
        every: str | None,
    ) -> StreamingQuery:
        pages = with_watermark_settings(inputs).read_stream(
            FINANCIAL_FEED, files_per_batch
        )
        stream = emit_pages_and_timeouts(pages, self.gap_seconds)
        return start_stream(books, self.job, stream, self._hold, every)

    def release_all(self, transaction: Transaction) -> None:
        """Flush the buffer after the stream has stopped, treating all pending pulls as complete."""
        pending_pulls = transaction.read(self.waiting)
        transaction.overwrite(self.waiting, pending_pulls.limit(0))
        self._release(transaction, pending_pulls)

    def _hold(self, transaction: Transaction, batch: DataFrame) -> None:
        """Append pages to the log and release timed-out pulls that have no newer pages."""
        # Evaluating the batch updates Spark's state store, so materialize it to do so only once.
        batch = transaction.materialize(batch.filter(col("group_id").isNotNull()))
        if batch.isEmpty():
            return
        is_page = col("page_id").isNotNull()
        pages = transaction.append_now(self.log, batch.filter(is_page))
        timeouts = batch.filter(~is_page).select(
            *PULL_KEY, col("arrived_at").alias("silent_since")
        )
        pulls = transaction.materialize(
            union_by_name(
                [
                    transaction.read(self.waiting),
                    pages.select(*self.waiting.columns),
                    timeouts,
                ]
            )
            .groupBy(*PULL_KEY)
            .agg(*(F.max(name).alias(name) for name in ("arrived_at", "silent_since")))
        )
        is_complete = fill_null(col("arrived_at") <= col("silent_since"), False)
        transaction.overwrite(self.waiting, pulls.filter(~is_complete))
        self._release(transaction, pulls.filter(is_complete), pages)

    def _release(
        self, transaction: Transaction, pulls: DataFrame, *new_pages: DataFrame
    ) -> None:
        if partitions := get_candidate_partitions(self.log, pulls):
            pages = union_by_name([transaction.read(self.log, partitions), *new_pages])
            page_counts = pages.groupBy(*PULL_KEY).agg(
                count_distinct("page_id").alias("page_count")
            )
            complete_pulls = transaction.materialize(
                page_counts.join(pulls, list(PULL_KEY), "left_semi")
            )
            self.release(transaction, complete_pulls, pages)
