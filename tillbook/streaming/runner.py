"""Run streaming queries that commit each micro-batch to the books exactly once."""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext, suppress
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillbook.books.folding import fold_tables
from tillbook.books.store import Books
from tillbook.books.transaction import ConflictError, Transaction
from tillbook.schemas import Table
from tillbook.session import clone_session
from tillbook.sources.tables import TableFolder

# Cap the files per micro-batch so that a failure while processing a backlog loses little work.
FILES_PER_BATCH = 10_000
POLL_INTERVAL_SECONDS = 0.1

# Every batch adds directories to the tables it writes. Compact them after this many batches.
BATCHES_PER_COMPACTION = 240

# Finalize windows as soon as the watermark passes them, even if no new input arrives. By default,
# Spark would also accept late rows for a window in the batch that finalizes it.
WATERMARK_SETTINGS = {
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
}

ApplyBatch = Callable[[Transaction, DataFrame], object]


def with_watermark_settings(folder: TableFolder) -> TableFolder:
    """Return a copy of the folder that uses a cloned session with `WATERMARK_SETTINGS`.

    Use this for streams whose results depend on when their windows are finalized.
    """
    return replace(folder, spark=clone_session(folder.spark, WATERMARK_SETTINGS))


def _apply_batch_once(
    job: str,
    apply: ApplyBatch,
    batch: DataFrame,
    batch_id: int,
    transaction: Transaction,
) -> list[Table]:
    """Apply a micro-batch unless it is already committed, and return the tables written.

    Spark can replay the last batch after a restart. The batch ID is committed in the same version
    as its rows, so replays are always detected. A replayed batch is still written to the noop
    sink, because a stateful query only saves its state when the batch is consumed.
    """
    progress_key = f"stream/{job}"
    query_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    last_commit = transaction.progress(
        progress_key, {"query_id": query_id, "batch_id": -1}
    )
    if last_commit["query_id"] != query_id:
        raise RuntimeError(
            f"the checkpoint of {job} was lost; its input would be counted again"
        )
    if batch_id > last_commit["batch_id"]:
        apply(transaction, batch)
        transaction.record_progress(
            progress_key, {"query_id": query_id, "batch_id": batch_id}
        )
    else:
        batch.write.save(format="noop", mode="append")
    return transaction.written_tables()


def start_stream(
    books: Books,
    job: str,
    stream: DataFrame,
    apply: ApplyBatch,
    every: str | None = None,
    turn: AbstractContextManager | None = None,
) -> StreamingQuery:
    """Start a streaming query that commits each micro-batch as one version of the books.

    Args:
        every: a trigger interval such as `1 minute`. If omitted, the query processes the
            available files and stops.
        turn: a lock shared with streams that write the same tables. It serializes their commits
            to avoid retrying a batch after a write conflict.

    The checkpoint is stored under `books.root`, so it is retained and moved with the data.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        with turn or nullcontext():
            tables = books.update(
                job, partial(_apply_batch_once, job, apply, batch, batch_id)
            ).result
            if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
                for table in tables:
                    # If concurrent writes keep conflicting, defer the table to the next compaction.
                    with suppress(ConflictError):
                        books.update(
                            f"fold_{job}", partial(fold_tables, tables=[table])
                        )

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(commit_batch)
        .queryName(f"{job} into {books.root}")
        .option("checkpointLocation", f"{books.root}/_streams/{job}")
        .trigger(**trigger)
        .start()
    )


def await_streams(
    queries: Sequence[StreamingQuery], on_poll: Callable[[], None] = lambda: None
) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [
                query
                for query in running
                if not query.awaitTermination(POLL_INTERVAL_SECONDS)
            ]
            on_poll()
    finally:
        for query in queries:
            query.stop()
