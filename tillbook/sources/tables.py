"""Table sources for jobs: a directory of plain tables or a snapshot of the books."""

import os
import re
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.books.store import Books
from tillbook.functions.times import in_period, to_site_time
from tillbook.schemas import (
    CATALOG,
    INPUT_TABLES,
    LOOKUP_TABLES,
    SKU_PARTS,
    SKUS,
    TIME,
    Table,
    schema_ddl,
)
from tillbook.storage.files import SharedPath

# Reader options by file format. Text formats fail on malformed records instead of returning nulls.
FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {"mode": "FAILFAST"},
}

# By default, a file stream silently ignores files more than a week older than the newest one.
MAX_FILE_AGE = "36500d"

# Upper bound on any time zone's offset from UTC.
MAX_ZONE_OFFSET = timedelta(hours=18)


class Tables(Protocol):
    """A consistent set of tables."""

    def has(self, table: Table) -> bool: ...

    def read(self, table: Table) -> DataFrame: ...

    def read_period(
        self, table: Table, start: datetime, end: datetime | None = None
    ) -> DataFrame:
        """Read the rows whose `dated_by` timestamp is in `[start, end)`."""
        return self.read(table).filter(in_period(table.dated_by, start, end))


@dataclass(frozen=True)
class TableFolder(Tables):
    """A directory that stores each table as a file or subdirectory named `TABLE.FORMAT`."""

    spark: SparkSession
    path: str
    file_format: str = "parquet"

    def location(self, table: Table) -> str:
        source_table = SKUS if table is CATALOG or table in SKU_PARTS else table
        return f"{self.path}/{source_table.name}.{self.file_format}"

    def has(self, table: Table) -> bool:
        return SharedPath(self.spark, self.location(table)).exists()

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared schema. Catalog tables are projected from `skus`."""
        if table is CATALOG:
            return self.read(SKUS).select(*CATALOG.columns)
        if table in SKU_PARTS:
            struct_column = SKU_PARTS[table]
            return (
                self.read(SKUS)
                .filter(col(struct_column).isNotNull())
                .select("sku", f"{struct_column}.*")
            )
        return self.read_files(table, [self.location(table)])

    def files(self, table: Table) -> DataFrame:
        """List the table's current data files as a DataFrame with a `path` column."""
        return self.spark.read.load(self.location(table), "binaryFile").select("path")

    def read_files(self, table: Table, paths: list[str]) -> DataFrame:
        return self.spark.read.load(
            paths,
            self.file_format,
            schema_ddl(table.columns),
            **FORMAT_OPTIONS[self.file_format],
        )

    def read_stream(self, table: Table, files_per_batch: int | None) -> DataFrame:
        """Read a table's files as a stream.

        The path is passed as a glob so that the file stream source accepts single-file tables
        as well as directories.
        """
        escaped_path = re.sub(r"([\\{}\[\]*?])", r"\\\1", self.path)
        rate_limit_options = (
            {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        )
        return self.spark.readStream.load(
            f"{escaped_path}/{{{table.name}.{self.file_format}}}",
            self.file_format,
            schema_ddl(table.columns),
            maxFileAge=MAX_FILE_AGE,
            **rate_limit_options,
            **FORMAT_OPTIONS[self.file_format],
        )


@dataclass(frozen=True)
class BooksWithInputs(Tables):
    """A combined view of the books and pending input feeds and files, for reports comparing them."""

    books: Tables
    inputs: Tables

    def has(self, table: Table) -> bool:
        return self._holder(table).has(table)

    def read(self, table: Table) -> DataFrame:
        return self._holder(table).read(table)

    def read_period(
        self, table: Table, start: datetime, end: datetime | None = None
    ) -> DataFrame:
        return self._holder(table).read_period(table, start, end)

    def _holder(self, table: Table) -> Tables:
        return self.inputs if table in INPUT_TABLES + LOOKUP_TABLES else self.books


@dataclass(frozen=True)
class LocalTimeTables(Tables):
    """Tables with timestamps converted to the seller's time zone, for local days and months."""

    tables: Tables
    zone: str

    def has(self, table: Table) -> bool:
        return self.tables.has(table)

    def read(self, table: Table) -> DataFrame:
        return self._localized(table, self.tables.read(table))

    def read_period(
        self, table: Table, start: datetime, end: datetime | None = None
    ) -> DataFrame:
        padded_range = (start - MAX_ZONE_OFFSET, end and end + MAX_ZONE_OFFSET)
        df = self.tables.read_period(table, *padded_range)
        return self._localized(table, df).filter(in_period(table.dated_by, start, end))

    def _localized(self, table: Table, df: DataFrame) -> DataFrame:
        timestamp_columns = (
            name for name, data_type in table.columns.items() if data_type == TIME
        )
        return df.withColumns(
            {name: to_site_time(name, self.zone) for name in timestamp_columns}
        )


FolderLike = str | os.PathLike | TableFolder
TableSource = str | os.PathLike | Tables


def open_folder(spark: SparkSession, folder: FolderLike) -> TableFolder:
    return (
        folder
        if isinstance(folder, TableFolder)
        else TableFolder(spark, os.fspath(folder))
    )


def open_tables(
    spark: SparkSession, source: TableSource, zone: str | None = None
) -> Tables:
    """Open the latest snapshot of the books at a path, or its plain tables if there is none.

    Timestamps are converted to `zone` if given, and are otherwise in UTC.
    """
    if zone is not None:
        return LocalTimeTables(open_tables(spark, source), zone)
    if not isinstance(source, str | os.PathLike):
        return source
    books = Books(spark, os.fspath(source))
    version = books.latest_version()
    return books.snapshot(version) if version else open_folder(spark, source)
