"""Line-based parsers for uploaded catalog, cost and expense files.

Each parser retains every line and adds the parsed fields, a `skipped` flag for header lines, and
a `fault` error code for malformed lines. Whitespace is not trimmed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dense_rank,
    get,
    lit,
    make_dt_interval,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    replace,
    row_number,
    size,
    unix_seconds,
    when,
)

from tillbook.functions.columns import with_pushdown_barrier, first_match, fill_null
from tillbook.functions.text import (
    read_amount,
    split_on_literal,
    drop_trailing_empty_fields,
)
from tillbook.functions.times import (
    EPOCH,
    timestamp_literal,
    truncate_to_date,
    parse_timestamp,
    read_date,
)
from tillbook.schemas import UPLOAD_LINES

CATALOG_KIND = "catalog"
COST_KIND = "cost"
EXPENSE_KIND = "expense"

CATALOG_FIELDS = (
    "sku",
    "vendor_name",
    "title",
    "description",
    "vendor_sku",
    "pack_text",
)

# For text files, `line_id` is file number * MAX_LINES_PER_FILE + line number.
MAX_LINES_PER_FILE = 10**12


def read_upload_files(
    spark: SparkSession, paths: Sequence[str], file_kind: str
) -> DataFrame:
    """Read text files as upload lines, numbered by file name and then by position in the file.

    `loaded_at` is the file's modification time. Large files are read in splits, so lines are
    numbered within each split and offset by the cumulative line count of the preceding splits.
    """
    modified_since_epoch = make_dt_interval(
        secs=unix_seconds("_metadata.file_modification_time")
    )
    lines = spark.read.text(list(paths), lineSep="\n").select(
        col("value").alias("line_text"),
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split"),
        (timestamp_literal(EPOCH) + modified_since_epoch).alias("loaded_at"),
    )
    preceding_splits_window = (
        Window.partitionBy("file_name")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    file_number = dense_rank().over(Window.orderBy("file_name")).cast("bigint")
    offsets = (
        lines.groupBy("file_name", "split")
        .count()
        .withColumn(
            "offset",
            file_number * MAX_LINES_PER_FILE
            + fill_null(F.sum("count").over(preceding_splits_window), 0),
        )
    )
    split_window = Window.partitionBy("file_name", "split").orderBy("arrival")
    return (
        lines.withColumn("arrival", monotonically_increasing_id())
        .join(offsets, ["file_name", "split"])
        .withColumn("line_id", col("offset") + row_number().over(split_window))
        .withColumn("file_kind", lit(file_kind))
        .select(*UPLOAD_LINES.columns)
    )


def _parse_lines(
    lines: DataFrame,
    file_kind: str,
    *,
    skipped: Column,
    fields: Column,
    values: dict[str, Column],
    faults: dict[str, Column],
) -> DataFrame:
    """Filter to `file_kind`, parse `values` from `fields`, and record each line's first error."""
    return (
        lines.filter(col("file_kind") == file_kind)
        .withColumn("fields", with_pushdown_barrier(fields))
        .withColumns({"skipped": skipped, **values})
        .withColumn("fault", when(~col("skipped"), first_match(faults)))
        .drop("fields")
    )


def is_valid_line() -> Column:
    return ~col("skipped") & col("fault").isNull()


def catalog_lines(lines: DataFrame) -> DataFrame:
    """Read `"sku","vendor","title","description"[,"vendor sku","pack size"]`.

    Titles hold bare inch marks, which a CSV reader would take for closing quotes. Only the three
    characters `","` separate fields, and an empty field may come without its quotes.
    """
    stripped_line = regexp_replace("line_text", r'(?s)\A"(.*)"\z', "$1")
    normalized_line = replace(stripped_line, lit(",,"), lit(',"",'))
    return _parse_lines(
        lines,
        CATALOG_KIND,
        skipped=col("line_text").contains("sku"),
        fields=drop_trailing_empty_fields(split_on_literal(normalized_line, '","')),
        values={
            name: get("fields", index) for index, name in enumerate(CATALOG_FIELDS)
        },
        faults={"wrong_field_count": ~size("fields").isin(4, 6)},
    )


def cost_lines(lines: DataFrame) -> DataFrame:
    """Parse `sku,cost[,start date]` lines. The start date defaults to the upload date."""
    sku, amount, raw_date = (get("fields", index) for index in range(3))
    start_date = when(raw_date.isNull(), truncate_to_date("loaded_at")).otherwise(
        read_date(raw_date)
    )
    return _parse_lines(
        lines,
        COST_KIND,
        skipped=col("line_text").rlike("sku|SKU"),
        fields=drop_trailing_empty_fields(
            split_on_literal(regexp_replace("line_text", r"\r\z", ""), ",")
        ),
        values={"sku": sku, "cost": read_amount(amount), "start_date": start_date},
        faults={
            "wrong_field_count": ~size("fields").isin(2, 3),
            "unreadable_cost": col("cost").isNull(),
            "unreadable_date": col("start_date").isNull(),
        },
    )


def parse_expense_lines(lines: DataFrame) -> DataFrame:
    """Read source, time, type, description and amount, separated by tabs. Empty text is null."""
    source, raw_timestamp, expense_type, description, amount = (
        nullif(get("fields", index), lit("")) for index in range(5)
    )
    return _parse_lines(
        lines,
        EXPENSE_KIND,
        skipped=lit(False),
        fields=split_on_literal("line_text", "\t"),
        values={
            "source_name": source,
            "expense_datetime": parse_timestamp(raw_timestamp),
            "type": expense_type,
            "description": description,
            "total": read_amount(amount),
        },
        faults={
            "wrong_field_count": size("fields") != 5,
            "missing_source": col("source_name").isNull(),
            "unreadable_time": col("expense_datetime").isNull(),
            "unreadable_amount": col("total").isNull(),
        },
    )
