"""Load manually entered expenses."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, min_by, nullif, struct, when

from tillbook.books.transaction import Transaction
from tillbook.functions.columns import first_match
from tillbook.functions.text import folded
from tillbook.loaders.opening import open_books
from tillbook.loaders.rejects import write_rejects
from tillbook.loaders.uploads import (
    record_uploads,
    build_line_rejects,
    get_pending_lines,
)
from tillbook.operators.merge import Stamp
from tillbook.schemas import EXPENSES, LOAD_ORDER, UPLOAD_LINES
from tillbook.sources.tables import FolderLike, open_folder
from tillbook.sources.uploads import parse_expense_lines
from tillbook.storage.scratch import materialize
from tillbook.vocabulary import SALARY

TABLES = (EXPENSES,)
VALUES = ("source_name", "expense_datetime", "type", "description", "total")

# Maximum single salary payment, in dollars.
SALARY_LIMIT = 4000

# Deduplication key. An entry with a null in any of these columns is never a duplicate.
SAME_EXPENSE = ("expense_datetime", "type", "description")


def _normalize_expenses(expenses: DataFrame) -> DataFrame:
    return expenses.withColumns(
        {"type": folded("type"), "description": folded("description")}
    )


def validate_expense_lines(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Parse expense lines and add an `outcome`: malformed, salary_limit, duplicate or inserted."""
    parsed = parse_expense_lines(lines)
    is_malformed = col("fault").isNotNull()
    is_over_limit = col("type").eqNullSafe(SALARY) & (col("total") < -SALARY_LIMIT)
    has_dedup_key = col("type").isNotNull() & col("description").isNotNull()
    first_occurrences = (
        _normalize_expenses(
            parsed.filter(~is_malformed & ~is_over_limit & has_dedup_key)
        )
        .groupBy(*SAME_EXPENSE)
        .agg(min_by("line_id", struct(*LOAD_ORDER)).alias("line_id"))
        .join(
            _normalize_expenses(stored).select(*SAME_EXPENSE).distinct(),
            list(SAME_EXPENSE),
            "left_anti",
        )
        .select("line_id", lit(True).alias("original"))
    )
    outcome = first_match(
        {
            "malformed": is_malformed,
            "salary_limit": is_over_limit,
            "duplicate": has_dedup_key & col("original").isNull(),
        },
        otherwise="inserted",
    )
    return parsed.join(first_occurrences, "line_id", "left").withColumns(
        {
            "outcome": outcome,
            "fault": coalesce("fault", nullif(outcome, lit("inserted"))),
        }
    )


def apply_expense_lines(transaction: Transaction, lines: DataFrame) -> DataFrame:
    """Insert valid entries that aren't already stored, and return all lines with their outcome."""
    validated_lines = materialize(
        validate_expense_lines(
            get_pending_lines(transaction.base, lines), transaction.read(EXPENSES)
        )
    )
    new_expenses = transaction.numbered(
        EXPENSES, validated_lines.filter(col("fault").isNull()), ["line_id"]
    )
    transaction.append(
        EXPENSES, new_expenses.withColumns(transaction.stamp.on_insert())
    )
    write_rejects(transaction, build_line_rejects(validated_lines, EXPENSES))
    record_uploads(transaction, validated_lines)
    return validated_lines


def get_line_outcomes(validated_lines: DataFrame) -> DataFrame:
    """Return each line's outcome and parsed values. Values are null for malformed lines."""
    is_well_formed = col("outcome") != "malformed"
    return validated_lines.select(
        "line_id",
        "outcome",
        *(when(is_well_formed, col(name)).alias(name) for name in VALUES)
    )


def add_expenses(
    spark: SparkSession,
    inputs: FolderLike,
    *,
    books: str | None = None,
    stamp: Stamp | None = None
) -> DataFrame:
    """Validate pending expense entries, insert the new ones and return each line's outcome."""
    folder = open_folder(spark, inputs)
    load = partial(apply_expense_lines, lines=folder.read(UPLOAD_LINES))
    update = open_books(folder, books, TABLES).update("add_expenses", load, stamp)
    return get_line_outcomes(update.result)
