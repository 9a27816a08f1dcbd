"""Transform the pages of settlement pulls into ledger rows and expense rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    min_by,
    posexplode,
    size,
    struct,
    when,
)

from tillbook.functions.columns import (
    sum_columns,
    first_match,
    fill_null,
    fill_null_array,
)
from tillbook.functions.money import cents, from_cents, money_sum
from tillbook.functions.times import EPOCH, ONE_MICROSECOND, read_feed_time
from tillbook.operators.classify import classify_item_amounts
from tillbook.operators.joins import lookup_join
from tillbook.operators.unions import union_by_name
from tillbook.schemas import AMOUNTS, LEDGER
from tillbook.sources.financial_feed import (
    ADJUSTMENT_LIST,
    CHARGEBACK_LIST,
    REFUND_LIST,
    SALES_LIST,
    explode_adjustment_items,
    order_items,
)
from tillbook.sources.tables import Tables
from tillbook.vocabulary import (
    ADVERTISING,
    MARKETPLACE,
    NO_ORDER,
    REFUND,
    SALE_EVENT_TYPE,
)

EVENT_KEY = ("group_id", "source_order_id", "event_type", "sku")
EXPENSE_KEY = ("group_id", "expense_dt", "type")

# Unique constraint on ledger rows that have a date, enforced across all groups.
EVENT_UNIQUE_KEY = ("posted_dt", "event_type", "source_order_id", "sku")

# When items are aggregated into one row, the first in this order supplies the date and marketplace.
EVENT_LIST_ORDER = (SALES_LIST, REFUND_LIST, ADJUSTMENT_LIST, CHARGEBACK_LIST)


def alias_group_id(groups: DataFrame) -> DataFrame:
    """Add the marketplace's id to stored groups under the feed's column name, `group_id`."""
    return groups.withColumn("group_id", col("ext_financial_event_group_id"))


def has_mixed_currencies() -> Column:
    """Return whether a pull has multiple currencies, in which case its amounts can't be summed."""
    return size("currencies") > 1


def build_ledger_rows(pages: DataFrame) -> DataFrame:
    """Build one classified row per group, order, event type and SKU.

    Chargebacks are treated as refunds.
    """
    orders = classify_item_amounts(order_items(pages)).withColumn(
        "event_type",
        when(col("event_list") == SALES_LIST, SALE_EVENT_TYPE).otherwise(REFUND),
    )
    adjustments = explode_adjustment_items(pages).withColumns(
        {
            "event_type": col("adjustment_type"),
            "order_id": lit(NO_ORDER),
            "marketplace_name": lit(MARKETPLACE),
            "other_fees": col("total_amount.amount"),
        }
    )
    items = union_by_name([orders, adjustments]).withColumnsRenamed(
        {"order_id": "source_order_id", "seller_sku": "sku"}
    )
    list_rank = array_position(lit(list(EVENT_LIST_ORDER)), col("event_list"))
    sort_key = struct(list_rank, "page_id", "event_pos", "item_pos")
    aggregated = items.groupBy(*EVENT_KEY).agg(
        min_by(struct("posted_date", "marketplace_name"), sort_key).alias("first"),
        fill_null(F.sum("quantity"), 0).alias("quantity"),
        *(money_sum(amount).alias(amount) for amount in AMOUNTS),
    )
    return aggregated.select(
        *EVENT_KEY,
        read_feed_time("first.posted_date").alias("posted_dt"),
        col("first.marketplace_name").alias("marketplace"),
        "quantity",
        *AMOUNTS,
        sum_columns(AMOUNTS).alias("total"),
    )


def _extract_expense_entries(pages: DataFrame, pulls: DataFrame) -> DataFrame:
    """Extract itemless adjustments, service fees and ad payments as (time, type, amount) rows."""
    adjustments = (
        pages.select("group_id", inline(ADJUSTMENT_LIST))
        .filter(size(fill_null_array("item_list")) == 0)
        .select(
            "group_id",
            read_feed_time("posted_date").alias("expense_dt"),
            col("adjustment_type").alias("type"),
            "adjustment_amount.amount",
        )
    )
    fee_pages = lookup_join(
        pages.filter(size("service_fee_events") > 0),
        pulls.select("group_id", col("event_start_dt").alias("expense_dt")),
        ["group_id"],
        spread_by=["page_id"],
    )
    service_fees = (
        fee_pages.select("group_id", "expense_dt", inline("service_fee_events"))
        .select("group_id", "expense_dt", inline("fees"))
        .drop("currency")
    )
    ad_payments = pages.select(
        "group_id", "page_id", posexplode("ad_payment_events").alias("pos", "ad")
    ).select(
        "group_id",
        read_feed_time("ad.posted_date").alias("expense_dt"),
        lit(ADVERTISING).alias("type"),
        "ad.transaction_value.amount",
        "ad.invoice_id",
        "page_id",
        "pos",
    )
    return union_by_name([adjustments, service_fees, ad_payments])


def build_expense_rows(pages: DataFrame, pulls: DataFrame) -> DataFrame:
    """Aggregate charges that have no SKU into one row per group, timestamp and type.

    Service fees have no timestamp, so they use their group's start time from `pulls`. The
    description lists the row's ad invoice ids, falling back to its type if there are none.
    """
    invoice_ids = F.expr(
        "listagg(invoice_id, ', ') within group (order by page_id, pos)"
    )
    return (
        _extract_expense_entries(pages, pulls)
        .groupBy(*EXPENSE_KEY)
        .agg(
            coalesce(invoice_ids, "type").alias("description"),
            count("*").alias("entry_count"),
            money_sum("amount").alias("total"),
        )
    )


def find_conflicting_keys(
    candidates: DataFrame, tables: Tables, replaced_groups: DataFrame
) -> DataFrame:
    """Return the unique keys that a new ledger row shares with another new row or a stored event.

    Stored events whose `feg_id` is in `replaced_groups` are ignored, and keys containing a null
    never conflict. `candidates` is scanned twice, so it should be materialized.
    """
    new_keys = candidates.dropna(subset=list(EVENT_UNIQUE_KEY)).select(
        *EVENT_UNIQUE_KEY, "group_id"
    )
    # The feed spans weeks while the ledger spans years, so read only the overlapping time range.
    time_range = new_keys.agg(F.min("posted_dt"), F.max("posted_dt")).first()
    min_dt, max_dt = (bound or EPOCH for bound in time_range)
    stored = tables.read_period(LEDGER, min_dt, max_dt + ONE_MICROSECOND)
    retained_events = lookup_join(
        stored, replaced_groups, ["feg_id"], "left_anti", spread_by=["id"]
    )
    return (
        union_by_name([retained_events.select(*EVENT_UNIQUE_KEY), new_keys])
        .groupBy(*EVENT_UNIQUE_KEY)
        .agg(
            count("*").alias("holders"),
            bool_or(col("group_id").isNull()).alias("is_stored"),
            F.min("group_id").alias("first_group"),
        )
        .filter((col("holders") > 1) & col("first_group").isNotNull())
    )


def with_duplicate_reason(candidates: DataFrame, conflicts: DataFrame) -> DataFrame:
    """Add `duplicate`: `stored` if the key is in the ledger, `feed` if a lower group id has it."""
    reason = first_match(
        {"stored": col("is_stored"), "feed": col("first_group") < col("group_id")}
    )
    joined = lookup_join(
        candidates, conflicts, EVENT_UNIQUE_KEY, "left", spread_by=["group_id"]
    )
    return joined.select(*candidates.columns, reason.alias("duplicate"))


def with_group_totals(
    groups: DataFrame, events: DataFrame, expenses: DataFrame, key: str = "feg_id"
) -> DataFrame:
    """Add the counts and sums of each group's ledger rows and expense rows, defaulting to 0."""
    combined = union_by_name(
        [
            events.select(
                key,
                "selling_fees",
                col("total").alias("event_total"),
                (col("total") != sum_columns(AMOUNTS)).alias("bad_total"),
            ),
            expenses.select(key, col("total").alias("expense_total")),
        ]
    )
    count_exprs = {
        "event_count": count("event_total"),
        "expense_count": count("expense_total"),
        "bad_total_events": count_if("bad_total"),
    }
    amount_cols = ("event_total", "expense_total", "selling_fees")
    totals = combined.groupBy(key).agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        *(F.sum(cents(name)).alias(name) for name in amount_cols),
    )
    return (
        groups.join(totals, key, "left")
        .fillna(0, list(count_exprs))
        .withColumns({name: from_cents(name) for name in amount_cols})
    )
