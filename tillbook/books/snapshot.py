"""Read-only snapshot of one committed version of the table store.

    ROOT/TABLE/WRITE_ID/part=VALUE/        an immutable folder of Parquet files
    ROOT/_versions/NUMBER/manifest.json    the folders that make up each table in a version

A reader loads one manifest and reads only the folders it lists. This provides snapshot isolation:
all tables are consistent with each other regardless of concurrent writes.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, element_at, lit, split, struct

from tillbook.functions.times import timestamp_literal, hours_since_epoch, in_period
from tillbook.operators.joins import join_on
from tillbook.operators.latest import get_latest_records
from tillbook.operators.unions import union_by_name
from tillbook.schemas import (
    CATALOG,
    INPUT_TABLES,
    LOOKUP_TABLES,
    ROW_HOUR,
    SKU_PARTS,
    SKUS,
    STORED_TABLES,
    Table,
)
from tillbook.storage.layout import partition_of, read_folders


class MissingTableError(LookupError):
    """Raised when a required source table has not been imported into the store."""


def filter_by_partitions(
    folders: Sequence[str], partitions: Collection[str] | None
) -> list[str]:
    return [
        path
        for path in folders
        if partitions is None or partition_of(path) in partitions
    ]


@dataclass(frozen=True)
class Manifest:
    """The contents and commit metadata of one version.

    Attributes:
        tables: each table's base folders, as paths relative to the root.
        changes: each table's change folders, whose rows override base rows with the same key.
            Later folders take precedence.
        last_ids: the highest surrogate ID in use for each table.
        progress: job checkpoints, committed atomically with the tables each job changed.
    """

    version: int = 0
    job: str | None = None
    user: str | None = None
    time: str | None = None
    tables: dict[str, list[str]] = field(default_factory=dict)
    changes: dict[str, list[str]] = field(default_factory=dict)
    last_ids: dict[str, int] = field(default_factory=dict)
    progress: dict[str, Any] = field(default_factory=dict)

    def all_folders(self) -> set[str]:
        return set().union(*self.tables.values(), *self.changes.values())


@dataclass(frozen=True)
class Snapshot:
    """A read-only view of all tables at one version."""

    spark: SparkSession
    root: str
    manifest: Manifest

    @property
    def version(self) -> int:
        return self.manifest.version

    def has(self, table: Table) -> bool:
        return (CATALOG if table is SKUS else table).name in self.manifest.tables

    def folders(self, table: Table) -> list[str]:
        return self.manifest.tables.get(table.name, [])

    def changes(self, table: Table) -> list[str]:
        return self.manifest.changes.get(table.name, [])

    def read(self, table: Table) -> DataFrame:
        """Read a table without its audit and internal columns."""
        return self.read_all(table).select(*table.columns)

    def read_period(
        self, table: Table, start: datetime, end: datetime | None = None
    ) -> DataFrame:
        """Read rows in `[start, end)`, using partition pruning and data skipping where possible."""
        upper, days = end or datetime.max, None
        if table.is_by_day:
            first_day = str(start.date())
            last_day = str(upper.date())
            days = {
                d
                for d in map(partition_of, self.folders(table))
                if first_day <= d <= last_day
            }
        hour_bounds = (
            hours_since_epoch(timestamp_literal(bound)) for bound in (start, upper)
        )
        predicate = col(ROW_HOUR).between(*hour_bounds) & in_period(
            table.dated_by, start, end
        )
        return self.read_all(table, days).filter(predicate).select(*table.columns)

    def read_all(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a table or selected partitions, including audit and internal columns."""
        if table is SKUS:
            return self._skus()
        if (
            not self.has(table)
            and table in STORED_TABLES + INPUT_TABLES + LOOKUP_TABLES
        ):
            raise MissingTableError(
                f"the books at {self.root} do not hold {table.name}"
            )
        base_df = self.read_folders(
            table, filter_by_partitions(self.folders(table), partitions)
        )
        change_folders = filter_by_partitions(self.changes(table), partitions)
        if not change_folders:
            return base_df
        changed_keys_df = self.read_folders(table, change_folders).select(*table.key)
        unchanged_df = join_on(
            base_df, changed_keys_df, table.key, "left_anti", null_safe=True
        )
        return union_by_name([unchanged_df, self._last_changes(table, change_folders)])

    def read_folders(self, table: Table, folders: Collection[str]) -> DataFrame:
        """Read the given folders of a table."""
        return read_folders(self.spark, self.root, table, folders)

    def _last_changes(self, table: Table, change_folders: Sequence[str]) -> DataFrame:
        changes_df = self.read_folders(table, change_folders)
        write_ids = list(
            dict.fromkeys(folder.split("/")[-2] for folder in change_folders)
        )
        if len(write_ids) == 1:
            return changes_df
        write_id = element_at(split("_metadata.file_path", "/"), -3)
        ranked_df = changes_df.withColumn(
            "_rank", array_position(lit(write_ids), write_id)
        )
        return get_latest_records(ranked_df, table.key, ["_rank"]).drop("_rank")

    def _skus(self) -> DataFrame:
        df = self.read(CATALOG)
        for table, name in SKU_PARTS.items():
            struct_col = struct(
                *(column for column in table.columns if column != "sku")
            )
            df = df.join(
                self.read(table).select("sku", struct_col.alias(name)), "sku", "left"
            )
        return df.select(*SKUS.columns)
