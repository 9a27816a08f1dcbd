"""Apply each uploaded line exactly once, even when an upload spans several batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tillbook.books.transaction import Transaction
from tillbook.functions.columns import fill_null
from tillbook.loaders.rejects import rejected
from tillbook.operators.merge import with_stored_row
from tillbook.schemas import APPLIED_UPLOADS, UPLOAD, UPLOAD_LINE_LOG, Table
from tillbook.sources.tables import Tables


def get_pending_lines(tables: Tables, lines: DataFrame) -> DataFrame:
    """Return the lines not yet applied, reading the log only from their earliest load date."""
    min_loaded_at = (
        lines.agg(F.min("loaded_at")).first()[0]
        if tables.has(UPLOAD_LINE_LOG)
        else None
    )
    if min_loaded_at is None:
        return lines
    applied_lines = tables.read_period(UPLOAD_LINE_LOG, min_loaded_at)
    return lines.join(applied_lines, list(UPLOAD_LINE_LOG.key), "left_anti")


def record_uploads(transaction: Transaction, validated_lines: DataFrame) -> None:
    """Mark the lines as applied and update each upload's total, skipped and rejected counts."""
    transaction.append(UPLOAD_LINE_LOG, validated_lines)
    counts = validated_lines.groupBy(*UPLOAD).agg(
        count("*").alias("line_count"),
        count_if("skipped").alias("skipped"),
        count("fault").alias("rejected"),
    )
    totals = {
        n: col(n) + fill_null(f"stored.{n}", 0) for n in APPLIED_UPLOADS.value_columns
    }
    uploads = with_stored_row(counts, transaction.read(APPLIED_UPLOADS), UPLOAD)
    transaction.upsert(
        APPLIED_UPLOADS, uploads.withColumns(totals | transaction.stamp.on_merge())
    )


def build_line_rejects(
    validated_lines: DataFrame, target: Table, reason_column: str = "fault"
) -> DataFrame:
    """Build reject records that identify the file, the line and the reason."""
    return rejected(
        validated_lines,
        reason_column,
        target=target.name,
        origin="file_name",
        identity=["line_id", "loaded_at"],
        content=["line_text"],
    )
