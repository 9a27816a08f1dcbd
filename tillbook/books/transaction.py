"""Multi-table transactions with concurrent writes and an atomic commit.

Plain Parquet does not support row updates, so every write creates new folders. These either
replace existing partitions or are tracked as change files and merged on read until compaction.
"""

from collections.abc import Callable, Collection, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from typing import Any, Literal, Self

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillbook.books.snapshot import Manifest, Snapshot, filter_by_partitions
from tillbook.functions.times import hours_since_epoch
from tillbook.operators.joins import lookup_join
from tillbook.operators.merge import Stamp, with_surrogate_ids
from tillbook.operators.unions import union_by_name
from tillbook.schemas import ROW_HOUR, Table
from tillbook.storage.layout import Layout, partition_of
from tillbook.storage.lookups import prune_by_keys
from tillbook.storage.scratch import ScratchSpace


class ConflictError(RuntimeError):
    """Raised when a concurrent job has committed to the same table or checkpoint first."""


@dataclass(frozen=True)
class _PendingWrite:
    """The output folders of an uncommitted write and how to apply them to the table.

    `kind` is the write mode: `rows` overwrites `partitions` (None for all), `changes` upserts by
    key, and `additions` inserts rows only where the key does not already exist.
    """

    folders: Future[list[str]]
    kind: Literal["rows", "changes", "additions"]
    partitions: Collection[str] | None = ()

    def applied_to(
        self, folders: list[str], changes: list[str]
    ) -> tuple[list[str], list[str]]:
        new_folders = self.folders.result()
        if self.kind == "additions":
            return folders, new_folders + changes
        if self.kind == "changes" and (folders or changes):
            return folders, changes + new_folders
        if self.partitions is None:
            return new_folders, []
        retained_folders, retained_changes = (
            [path for path in paths if partition_of(path) not in self.partitions]
            for paths in (folders, changes)
        )
        return retained_folders + new_folders, retained_changes


class Transaction:
    """Reads from one snapshot and stages at most one write per table.

    Each write starts immediately as its own Spark job, but is not visible to readers until `Books`
    commits the transaction.
    """

    def __init__(self, base: Snapshot, stamp: Stamp):
        self.base = base
        self.stamp = stamp
        self._scratch = ScratchSpace(base.spark)
        self._pool = ThreadPoolExecutor()
        self._writes: dict[Table, _PendingWrite] = {}
        self._written_ids: list[tuple[str, int]] = []
        self._progress: dict[str, Any] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._pool.shutdown(cancel_futures=True)
        self._scratch.discard()

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a table or selected partitions as of the start of the transaction."""
        return self.base.read_all(table, partitions)

    def materialize(self, df: DataFrame) -> DataFrame:
        """Materialize `df` for reuse across writes. It is valid until the transaction ends."""
        return self._scratch.materialize(df)

    def matching(
        self,
        table: Table,
        keys_df: DataFrame,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Return a superset of the table's rows that match `keys_df` on its columns."""
        return prune_by_keys(
            self.read(table, partitions), keys_df, table.lookup_by, self.materialize
        )

    def numbered(
        self, table: Table, df: DataFrame, natural_key: Sequence[str]
    ) -> DataFrame:
        """Assign surrogate IDs that the table has never used."""
        return with_surrogate_ids(
            df, natural_key, self.base.manifest.last_ids.get(table.name, 0)
        )

    def progress(self, name: str, default: Any = None) -> Any:
        return self.base.manifest.progress.get(name, default)

    def record_progress(self, name: str, value: Any) -> None:
        self._progress[name] = value

    def overwrite(
        self,
        table: Table,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        layout: Layout | None = None,
    ) -> None:
        """Overwrite the table, or the given partitions, with `df`."""
        write_fn = partial(self._write, table, df, partitions, layout)
        self._start(table, write_fn, "rows", partitions)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows that are known to be new, without checking for duplicates."""
        self.overwrite(table, df, partitions=())

    def append_now(self, table: Table, df: DataFrame) -> DataFrame:
        """Like `append`, but block until the write finishes and read the new rows back."""
        self.append(table, df)
        write_dirs = {
            folder.rpartition("/")[0] for folder in self._writes[table].folders.result()
        }
        return self.base.read_folders(table, write_dirs).select(*table.columns)

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Upsert rows by key without rewriting existing files (merge-on-read)."""
        self._start(table, partial(self._write, table, df), "changes")

    def replace(
        self,
        table: Table,
        keys_df: DataFrame,
        df: DataFrame,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Delete existing rows that match `keys_df` on its columns, then insert `df`.

        If the deleted rows are known to be in certain `partitions`, only those are rewritten.
        """
        target_df = self.read(table, partitions)
        retained_df = lookup_join(
            target_df, keys_df, keys_df.columns, "left_anti", spread_by=table.key
        )
        self.overwrite(
            table,
            union_by_name([retained_df, _conform_to_schema(table, df)]),
            partitions,
        )

    def add_missing(self, table: Table, df: DataFrame) -> None:
        """Insert one row for each key that is not already in the table.

        Existing rows always take precedence, so concurrent jobs can insert into the same table
        without a conflict.
        """
        key = list(table.key)

        def write_missing_rows() -> list[str]:
            existing_df = self.matching(table, df.select(key)).select(key)
            return self._write(
                table, df.dropDuplicates(key).join(existing_df, key, "left_anti")
            )

        self._start(table, write_missing_rows, "additions")

    def wait(self) -> None:
        """Block until all writes finish, raising the first failure."""
        for write in self._writes.values():
            write.folders.result()

    def written_tables(self) -> list[Table]:
        return list(self._writes)

    def manifest_after(self, head: Snapshot, job: str) -> Manifest:
        """Build the next manifest on top of `head`, which may be newer than the base snapshot."""
        latest, base = head.manifest, self.base
        conflicts = [
            table.name
            for table, write in self._writes.items()
            if head.folders(table) != base.folders(table)
            or (
                write.kind != "additions" and head.changes(table) != base.changes(table)
            )
        ]
        conflicts += [
            key
            for key in self._progress
            if latest.progress.get(key) != self.progress(key)
        ]
        if conflicts:
            raise ConflictError(
                f"{', '.join(conflicts)} changed while {job} was running"
            )

        tables = dict(latest.tables)
        changes = dict(latest.changes)
        for table, write in self._writes.items():
            updated_folders = write.applied_to(head.folders(table), head.changes(table))
            tables[table.name], changes[table.name] = updated_folders
        last_ids = dict(latest.last_ids)
        for name, max_id in self._written_ids:
            last_ids[name] = max(max_id, last_ids.get(name, 0))
        return Manifest(
            version=latest.version + 1,
            job=job,
            user=self.stamp.user,
            time=self.stamp.time.isoformat(),
            tables=tables,
            changes=changes,
            last_ids=last_ids,
            progress=latest.progress | self._progress,
        )

    def _start(
        self,
        table: Table,
        write_fn: Callable[[], list[str]],
        kind: str,
        partitions: Collection[str] | None = (),
    ) -> None:
        if table in self._writes:
            raise ValueError(
                f"{table.name} is already being written in this transaction"
            )
        inherit_job_group = inheritable_thread_target(self.base.spark)
        future = self._pool.submit(inherit_job_group(write_fn))
        self._writes[table] = _PendingWrite(
            future, kind, partitions and set(partitions)
        )

    def _write(
        self,
        table: Table,
        df: DataFrame,
        replaced_partitions: Collection[str] | None = (),
        layout: Layout | None = None,
    ) -> list[str]:
        """Write `df` to a new folder per partition and record the maximum of each ID column."""
        base = self.base
        df = _conform_to_schema(table, df)
        observation = Observation()
        if layout is None:
            existing_folders = base.folders(table) + base.changes(table)
            replaced_folders = filter_by_partitions(
                existing_folders, replaced_partitions
            )
            layout = Layout.following(
                base.spark, base.root, table, existing_folders, replaced_folders
            )
        if table.id_columns:
            df = df.observe(
                observation, *(F.max(name).alias(name) for name in table.id_columns)
            )
        folders = layout.write(base.root, table, df)
        if folders and table.id_columns:
            for column, max_id in observation.get.items():
                self._written_ids.append((table.id_columns[column], max_id or 0))
        return folders


def _conform_to_schema(table: Table, df: DataFrame) -> DataFrame:
    """Select and cast columns to match the table's storage schema."""
    if table.dated_by:
        df = df.withColumn(ROW_HOUR, hours_since_epoch(table.dated_by))
    casts = (
        f"cast({name} as {dtype}) as {name}"
        for name, dtype in table.all_columns.items()
    )
    return df.selectExpr(*casts)
