"""Helpers for writing test tables and comparing results with each other and with reference SQL."""

import importlib
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.schemas import Table, schema_ddl


def _to_arrow_table(schema: str, rows: Iterable) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark: SparkSession, schema: str, rows: Iterable) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_tables(data_dir: Path, tables: Mapping[Table, Iterable]) -> str:
    """Append one Parquet file to each table. Rows are tuples or dicts; missing fields are null."""
    for table, rows in tables.items():
        table_dir = data_dir / f"{table.name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(schema_ddl(table.columns), rows),
            table_dir / f"{uuid4().hex}.parquet",
        )
    return str(data_dir)


def run_sql(data_dir: str | Path, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def read_reference_sql(job: Callable) -> str:
    """Return the reference query named after the job from its sibling `_sql` module."""
    return getattr(
        importlib.import_module(f"{job.__module__}_sql"), job.__name__.upper()
    )


def bag(rows: DataFrame | Iterable) -> Counter:
    """Return the rows as an unordered multiset, with floats rounded to ten significant digits."""
    if isinstance(rows, DataFrame):
        rows = rows.collect()
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def assert_matches_sql(
    result_df: DataFrame, job: Callable, data_dir: str | Path
) -> None:
    expected_columns, expected_rows = run_sql(data_dir, read_reference_sql(job))
    assert result_df.columns == expected_columns
    assert bag(result_df) == bag(expected_rows)


def collect_as_dict(df: DataFrame, key_col: str, value_col: str) -> dict:
    return dict(df.select(key_col, value_col).collect())


def drop_last_batch_commit(books_folder: str) -> None:
    """Simulate a stream crash between publishing a batch and committing it to the checkpoint."""
    (commits_dir,) = Path(books_folder).glob("_streams/*/commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda commit: int(commit.name))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


def corrupt_parquet_data(files: Iterable[Path]) -> int:
    """Zero out Parquet data but keep the footers, so row reads fail. Return the file count."""
    files = list(files)
    for file in files:
        content = file.read_bytes()
        footer_size = int.from_bytes(content[-8:-4], "little") + 8
        file.write_bytes(
            content[:4] + bytes(len(content) - footer_size - 4) + content[-footer_size:]
        )
        file.with_name(f".{file.name}.crc").unlink(missing_ok=True)
    return len(files)
