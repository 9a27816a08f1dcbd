"""Replace settlement groups in the ledger: plan an action per group, then execute the plan."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, length, lit, struct, when

from tillbook.books.transaction import Transaction
from tillbook.functions.columns import any_of, first_match, fill_null
from tillbook.functions.ledger import group_month
from tillbook.loaders.claims import LedgerChange, read_current_claims, replace_claims
from tillbook.loaders.fallbacks import (
    fallback_pointer_columns,
    fallback_rows,
    save_fallback_rows,
    unpack_fallback_rows,
)
from tillbook.loaders.feed_logs import whole_pulls
from tillbook.loaders.placeholders import add_placeholders
from tillbook.loaders.rejects import write_rejects, rejected
from tillbook.operators.joins import join_on, lookup_join
from tillbook.operators.merge import merge_action, with_stored_row
from tillbook.operators.settlements import (
    EVENT_KEY,
    EXPENSE_KEY,
    alias_group_id,
    find_conflicting_keys,
    build_expense_rows,
    build_ledger_rows,
    has_mixed_currencies,
    with_duplicate_reason,
)
from tillbook.operators.unions import union_by_name
from tillbook.schemas import (
    AMOUNTS,
    EXPENSE_EVENTS,
    GROUPS,
    LEDGER,
    MAX_SKU_LENGTH,
    Table,
)
from tillbook.session import run_concurrently
from tillbook.sources.financial_feed import PULL_KEY, latest_pulls, get_pages_for_pulls
from tillbook.sources.tables import Tables
from tillbook.storage.layout import get_candidate_partitions
from tillbook.storage.scratch import ScratchSpace
from tillbook.vocabulary import CLOSED_GROUP_STATUS, SOURCE_NAME

# Columns that uniquely identify a row of a loaded group.
ROW_KEYS = {
    LEDGER: ("feg_id", "source_order_id", "event_type", "sku"),
    EXPENSE_EVENTS: ("feg_id", "expense_dt", "type"),
}

# Key of the progress entry that names the stream with exclusive write access to the ledger.
LEDGER_OWNER = "ledger_keeper"


@dataclass(frozen=True)
class LedgerRules:
    """Options that control how a job writes to the ledger.

    Attributes:
        keeper: the stream with exclusive write access to the ledger, if any. It treats all pulls
            as a single load, so a quarantined pull rolls its group back to the opening tables.
            Regular loads roll back only the quarantined pull.
        stored_copies_stay: whether to retain opening events with duplicate keys in the ledger.
    """

    keeper: str | None = None
    stored_copies_stay: bool = True

    def check_keeper(self, transaction: Transaction) -> None:
        if (owner := transaction.progress(LEDGER_OWNER)) != self.keeper:
            raise ValueError(f"only the stream {owner} may change this ledger")

    def inherits_fallback(self) -> Column:
        """Return whether a planned pull rolls back to the same rows as its group's stored pull."""
        stored_pulled_at = col("stored.pulled_at")
        return (
            stored_pulled_at.isNotNull()
            if self.keeper
            else fill_null(stored_pulled_at == col("pulled_at"), False)
        )


def _is_up_to_date() -> Column:
    """Return whether a stored group can be skipped when no reload is forced.

    A closed group is final, and an open group with the same status and total is unchanged. Two
    rules take precedence: an older pull never replaces a newer one, and additional pages of the
    stored pull always trigger a reload.
    """
    stored = col("stored")
    same_status = stored["processing_status"] == col("processing_status")
    is_unchanged = same_status & (stored["total"] == col("total"))
    no_new_pages = col("page_count") <= stored["page_count"]
    return (
        when(col("pulled_at") < stored["pulled_at"], True)
        .when(col("pulled_at") == stored["pulled_at"], no_new_pages)
        .otherwise((stored["processing_status"] == CLOSED_GROUP_STATUS) | is_unchanged)
    )


def quarantine_reason() -> Column:
    """Return the reason to quarantine a pull, or null if it is valid."""
    return first_match(
        {
            "mixed_currencies": has_mixed_currencies(),
            "missing_status": col("processing_status").isNull(),
            "missing_total": col("total").isNull(),
            "missing_currency": col("header_currency").isNull(),
            "missing_balance": col("beginning_balance").isNull(),
        }
    )


def plan_groups(
    transaction: Transaction, pulls: DataFrame, force: bool = False
) -> DataFrame:
    """Return each pull with its `stored` group, its group's `feg_id` and the `action` to take."""
    reason = quarantine_reason()
    action = first_match(
        {
            "quarantined": reason.isNotNull(),
            "inserted": col("stored").isNull(),
            "skipped": lit(False) if force else _is_up_to_date(),
        },
        otherwise="replaced",
    )
    stored = transaction.matching(
        GROUPS, pulls.select("group_id").toDF(GROUPS.lookup_by)
    )
    joined = with_stored_row(pulls, alias_group_id(stored), ["group_id"])
    return transaction.numbered(GROUPS, joined, ["group_id"]).withColumns(
        {"quarantine": reason, "action": action, "feg_id": coalesce("stored.id", "id")}
    )


def _overflows(table: Table, *columns: str) -> Column:
    return any_of(col(name).try_cast(table.columns[name]).isNull() for name in columns)


def _parse_and_validate_events(pages: DataFrame) -> DataFrame:
    """Parse pages into ledger rows, with any row-level validation error in `fault`."""
    required_columns = ("source_order_id", "event_type", "marketplace", "sku")
    error = first_match(
        {f"missing_{name}": col(name).isNull() for name in required_columns}
        | {
            "sku_too_long": length("sku") > MAX_SKU_LENGTH,
            "out_of_range": _overflows(LEDGER, "quantity", *AMOUNTS, "total"),
        }
    )
    return build_ledger_rows(pages).withColumn("fault", error)


def validate_events(
    tables: Tables, pages: DataFrame, replaced_groups: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Dry-run the load and return the pages' ledger rows, with any reject reason in `fault`."""
    events = scratch.materialize(_parse_and_validate_events(pages))
    conflicting_keys = find_conflicting_keys(
        events.filter(col("fault").isNull()), tables, replaced_groups
    )
    validated = with_duplicate_reason(events, scratch.materialize(conflicting_keys))
    duplicate_reason = concat(lit("duplicate_of_"), "duplicate")
    return validated.withColumn("fault", coalesce("fault", duplicate_reason)).drop(
        "duplicate"
    )


def validate_expenses(pages: DataFrame, pulls: DataFrame) -> DataFrame:
    """Return the pages' expense rows, with any validation error in `fault`."""
    error = first_match(
        {
            "undated": col("expense_dt").isNull(),
            "out_of_range": _overflows(EXPENSE_EVENTS, "total"),
        }
    )
    return build_expense_rows(pages, pulls).withColumn("fault", error)


def group_start() -> Column:
    """Return a planned group's start time, or its pull time if the start is missing or invalid."""
    return coalesce("event_start_dt", "pulled_at")


def _build_headers(
    transaction: Transaction, groups_to_load: DataFrame, rules: LedgerRules
) -> DataFrame:
    """Build header rows for the settlement groups table."""
    return groups_to_load.withColumns(
        {
            "id": col("feg_id"),
            "source_name": lit(SOURCE_NAME),
            "ext_financial_event_group_id": col("group_id"),
            "event_start_dt": group_start(),
            "currency_code": col("header_currency"),
            **fallback_pointer_columns(transaction, rules.inherits_fallback()),
            **transaction.stamp.on_merge(),
        }
    )


def _write_headers(
    transaction: Transaction,
    headers: DataFrame,
    rollback_groups: DataFrame,
    restored_headers: DataFrame,
) -> None:
    """Upsert changed headers. The table is rewritten only if a rollback deletes a new group."""
    compare_columns = [*GROUPS.value_columns, "pulled_at", "page_count"]
    changed = union_by_name(
        [headers.filter(merge_action(compare_columns) != "unchanged"), restored_headers]
    )
    rollback_ids = rollback_groups.select(col("feg_id").alias("id"))
    if rollback_ids.join(restored_headers, "id", "left_anti").isEmpty():
        transaction.upsert(GROUPS, changed)
    else:
        transaction.replace(
            GROUPS, union_by_name([changed.select("id"), rollback_ids]), changed
        )


def _materialize_group_rows(
    transaction: Transaction,
    table: Table,
    df: DataFrame,
    headers: DataFrame,
    previous_rows: DataFrame,
) -> DataFrame:
    """Add group attributes, ids and audit columns to a pull's rows and materialize them.

    A row with a match in `previous_rows`, from an earlier pull of its group, keeps its id and, if
    unchanged, its audit values.
    """
    key = ROW_KEYS[table]
    group_attributes = headers.select(
        "group_id", "feg_id", "currency_code", group_month().alias("group_month")
    )
    df = lookup_join(df, group_attributes, ["group_id"], spread_by=key[1:])
    stored = previous_rows.select(*key, struct("*").alias("stored"))
    joined = join_on(
        transaction.numbered(table, df, key), stored, key, "left", null_safe=True
    )
    audit_columns = transaction.stamp.on_change(
        merge_action(table.value_columns) != "unchanged"
    )
    enriched = joined.withColumns({"id": coalesce("stored.id", "id"), **audit_columns})
    return transaction.materialize(enriched.drop("stored"))


def _build_rejects(
    table: Table, validated: DataFrame, key: Sequence[str], content: Sequence[str]
) -> DataFrame:
    return rejected(
        validated,
        "fault",
        target=table.name,
        origin="group_id",
        identity=key,
        content=content,
    )


def _filter_by_groups(df: DataFrame, groups: DataFrame) -> DataFrame:
    return lookup_join(
        df, groups.select("feg_id"), ["feg_id"], "left_semi", spread_by=["id"]
    )


def replace_groups(
    transaction: Transaction,
    feed: DataFrame,
    plan: DataFrame,
    rules: LedgerRules = LedgerRules(),
) -> LedgerChange:
    """Execute a materialized plan: write the headers, events and expenses of the groups to load.

    A pull may be loaded before all its pages arrive. If later pages cause it to be quarantined, it
    is rolled back: its group's previous rows are restored and go through the usual deduplication
    by event key. Only the partitions of groups that lose rows are rewritten.
    """
    rules.check_keeper(transaction)
    action = col("action")
    is_valid = col("fault").isNull()
    groups_to_load = plan.filter(action.isin("inserted", "replaced"))
    needs_rollback = (action == "quarantined") & rules.inherits_fallback()
    rollback_groups = plan.filter(needs_rollback)
    groups_to_clear = plan.filter((action == "replaced") | needs_rollback)
    headers = _build_headers(transaction, groups_to_load, rules)
    fallbacks = fallback_rows(transaction, rollback_groups)
    partitions = get_candidate_partitions(
        LEDGER, groups_to_clear, group_month("stored.event_start_dt")
    )
    previous_rows = {
        GROUPS: groups_to_clear.select("feg_id", "stored.*"),
        LEDGER: _filter_by_groups(
            read_current_claims(transaction, partitions), groups_to_clear
        ),
        EXPENSE_EVENTS: transaction.read(EXPENSE_EVENTS, partitions),
    }
    pages = get_pages_for_pulls(feed, groups_to_load)

    def write_groups() -> DataFrame:
        _write_headers(
            transaction,
            headers,
            rollback_groups,
            unpack_fallback_rows(fallbacks, GROUPS),
        )
        save_fallback_rows(
            transaction, headers.filter(~rules.inherits_fallback()), previous_rows
        )
        content_columns = (
            *PULL_KEY,
            "processing_status",
            "total",
            "currencies",
            "fault",
        )
        return _build_rejects(
            GROUPS,
            plan.withColumnRenamed("quarantine", "fault"),
            PULL_KEY,
            content_columns,
        )

    def write_expenses() -> DataFrame:
        incoming = validate_expenses(pages, groups_to_load)
        # Only rows loaded from a pull are guaranteed to be unique by row key.
        previously_pulled = _filter_by_groups(
            previous_rows[EXPENSE_EVENTS],
            groups_to_clear.filter("stored.pulled_at IS NOT NULL"),
        )
        expenses = _materialize_group_rows(
            transaction, EXPENSE_EVENTS, incoming, headers, previously_pulled
        )
        rows_to_write = union_by_name(
            [expenses.filter(is_valid), unpack_fallback_rows(fallbacks, EXPENSE_EVENTS)]
        )
        transaction.replace(
            EXPENSE_EVENTS, groups_to_clear.select("feg_id"), rows_to_write, partitions
        )
        return _build_rejects(EXPENSE_EVENTS, expenses, EXPENSE_KEY, incoming.columns)

    def write_events() -> tuple[LedgerChange, DataFrame]:
        incoming = _parse_and_validate_events(pages)
        is_from_feed = col("fed_by").isNotNull()
        events = _materialize_group_rows(
            transaction,
            LEDGER,
            incoming,
            headers,
            previous_rows[LEDGER].filter(is_from_feed),
        )
        claims = events.filter(is_valid).withColumnRenamed("group_id", "fed_by")
        claims = union_by_name([claims, unpack_fallback_rows(fallbacks, LEDGER)])
        change = replace_claims(
            transaction, previous_rows[LEDGER], claims, rules.stored_copies_stay
        )
        add_placeholders(transaction, change.admitted.filter(is_from_feed))
        duplicates = change.refused.filter(is_from_feed).withColumns(
            {"group_id": col("fed_by"), "fault": col("refusal")}
        )
        reject_dfs = (
            _build_rejects(LEDGER, df, EVENT_KEY, incoming.columns)
            for df in (events, duplicates)
        )
        return change, union_by_name(reject_dfs)

    # The three steps write to different tables, and each returns its rejects.
    steps = (write_events, write_expenses, write_groups)
    (change, event_rejects), *other_rejects = run_concurrently(
        transaction.base.spark, *steps
    )
    write_rejects(transaction, event_rejects, *other_rejects)
    return change


def load_latest_pulls(transaction: Transaction, feed: DataFrame) -> None:
    """Load the latest pull of each group in the feed, using the default ledger rules."""
    plan = transaction.materialize(plan_groups(transaction, latest_pulls(feed)))
    replace_groups(transaction, feed, plan)


def apply_settlement_batch(transaction: Transaction, batch: DataFrame) -> None:
    """Load a batch of the feed, together with previously received pages of the same pulls."""
    load_latest_pulls(transaction, whole_pulls(transaction, batch))
