"""Load cost files into the effective-dated cost history."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillbook.books.transaction import Transaction
from tillbook.functions.columns import first_match
from tillbook.loaders.opening import open_books
from tillbook.loaders.rejects import write_rejects
from tillbook.loaders.uploads import (
    record_uploads,
    build_line_rejects,
    get_pending_lines,
)
from tillbook.operators.cost_history import apply_cost_changes, get_history_states
from tillbook.operators.joins import lookup_join
from tillbook.operators.latest import get_latest_records
from tillbook.operators.merge import Stamp, merge_action, with_stored_row
from tillbook.operators.unions import union_by_name
from tillbook.schemas import (
    CATALOG,
    COST_CHANGES,
    LOAD_ORDER,
    OPENING_COSTS,
    SKU_COSTS,
    UPLOAD_LINES,
)
from tillbook.sources.tables import FolderLike, open_folder
from tillbook.sources.uploads import cost_lines, is_valid_line
from tillbook.storage.layout import get_candidate_partitions

TABLES = (CATALOG, SKU_COSTS)

# Deduplication key: only the last line per upload and SKU is kept.
UPLOAD_SKU = ("file_name", "loaded_at", "sku")


def validate_cost_lines(
    lines: DataFrame, catalog: DataFrame, history: DataFrame
) -> DataFrame:
    """Parse cost lines, adding the SKU's history `state` and any validation error as `fault`."""
    states = get_history_states(catalog, history)
    parsed = lookup_join(
        cost_lines(lines), states, ["sku"], "left", spread_by=["line_id"]
    )
    state = col("state")
    error = first_match(
        {"unknown_sku": state.isNull(), "key_clash": state == "blocked"}
    )
    return parsed.withColumn(
        "fault", when(is_valid_line(), error).otherwise(col("fault"))
    )


def cost_changes(validated_lines: DataFrame) -> DataFrame:
    """Return the cost changes to apply: the last valid line per upload and SKU."""
    valid_lines = validated_lines.filter(is_valid_line()).select(
        "file_name", "sku", *LOAD_ORDER, "cost", "start_date"
    )
    return get_latest_records(valid_lines, UPLOAD_SKU, ["line_id"])


def rebuild_cost_histories(
    changes: DataFrame,
    history: DataFrame,
    opening_costs: DataFrame,
    change_log: DataFrame,
    stamp: Stamp,
) -> DataFrame:
    """Rebuild the history of each SKU in `changes` by replaying all changes on its opening costs.

    A change can't be reverted using the history alone. A full replay lets a line supersede one from
    the same upload in `change_log`, and applies late-arriving files in the correct load order.
    """
    skus = changes.select("sku").distinct()
    change_log, opening_costs = (
        df.join(skus, "sku", "left_semi") for df in (change_log, opening_costs)
    )
    opening_costs = union_by_name(
        [opening_costs, _get_unchanged_histories(history, skus, change_log)]
    )
    latest_changes = get_latest_records(
        union_by_name([changes, change_log]), UPLOAD_SKU, ["line_id"]
    )
    latest_changes = lookup_join(
        latest_changes,
        get_history_states(skus, opening_costs),
        ["sku"],
        spread_by=["line_id"],
    )
    return apply_cost_changes(opening_costs, latest_changes, stamp)


def _get_unchanged_histories(
    history: DataFrame, skus: DataFrame, change_log: DataFrame
) -> DataFrame:
    unchanged_skus = skus.join(change_log.select("sku").distinct(), "sku", "left_anti")
    return history.join(unchanged_skus, "sku", "left_semi")


def _stamp_changed_rows(df: DataFrame, history: DataFrame, stamp: Stamp) -> DataFrame:
    """Update audit columns on changed rows only. A row with a different cost counts as new."""
    matched = with_stored_row(df, history, ["sku", "start_date", "cost"])
    return matched.withColumns(
        stamp.on_change(merge_action(["end_date"]) != "unchanged")
    )


def apply_cost_lines(transaction: Transaction, lines: DataFrame) -> None:
    """Apply all pending cost lines in load order, updating only the SKUs they reference."""
    history, opening_costs, change_log = map(
        transaction.read, (SKU_COSTS, OPENING_COSTS, COST_CHANGES)
    )
    pending_lines = get_pending_lines(transaction.base, lines)
    stamp = transaction.stamp
    validated_lines = transaction.materialize(
        validate_cost_lines(pending_lines, transaction.read(CATALOG), history)
    )
    changes = transaction.append_now(COST_CHANGES, cost_changes(validated_lines))
    if not changes.isEmpty():
        skus = changes.select("sku").distinct()
        transaction.append(
            OPENING_COSTS, _get_unchanged_histories(history, skus, change_log)
        )
        rebuilt_history = rebuild_cost_histories(
            changes, history, opening_costs, change_log, stamp
        )
        stamped_history = _stamp_changed_rows(rebuilt_history, history, stamp)
        transaction.replace(
            SKU_COSTS, skus, stamped_history, get_candidate_partitions(SKU_COSTS, skus)
        )
    write_rejects(transaction, build_line_rejects(validated_lines, SKU_COSTS))
    record_uploads(transaction, validated_lines)


def load_sku_costs(
    spark: SparkSession,
    inputs: FolderLike,
    *,
    books: str | None = None,
    stamp: Stamp | None = None
) -> DataFrame:
    """Apply pending cost files, closing, deleting and backdating rows, and return the history."""
    folder = open_folder(spark, inputs)
    load = partial(apply_cost_lines, lines=folder.read(UPLOAD_LINES))
    update = open_books(folder, books, TABLES).update("load_costs", load, stamp)
    return update.after.read(SKU_COSTS).select("sku", "start_date", "cost", "end_date")
