"""Aggregate inventory polls into one summary row per SKU.

Merging the summaries of any two sets of polls gives the summary of their union. The resulting stock
and listing are therefore unaffected by late arrivals, duplicates or batch boundaries.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, least, row_number, struct, when

from tillbook.schemas import POLL_ORDER

# Summary columns taken from the latest poll.
LAST_POLL_COLUMNS = (
    "last_poll",
    "asin",
    "quantity_instock",
    "quantity_total",
    "instock_date",
)


def summarize_listings(polls: DataFrame) -> DataFrame:
    """Return the `last` poll with its values and the first poll with stock, per SKU and listing."""
    poll_order = struct(*POLL_ORDER)
    has_stock = (col("quantity_instock") > 0) | (col("quantity_total") > 0)
    return (
        polls.withColumn("last_poll", poll_order)
        .groupBy("sku", "asin")
        .agg(
            F.max(struct(*LAST_POLL_COLUMNS)).alias("last"),
            F.min(when(has_stock, poll_order)).alias("first_stocked_poll"),
        )
    )


def summarize_skus(listing_summaries: DataFrame) -> DataFrame:
    """Return each SKU's last poll, first poll with stock and last poll under another listing."""
    sku_summaries = listing_summaries.groupBy("sku").agg(
        F.max("last").alias("last"),
        F.min("first_stocked_poll").alias("first_stocked_poll"),
    )
    # The rank limit is applied before the shuffle, so each task emits at most two rows per SKU.
    recency_rank = row_number().over(Window.partitionBy("sku").orderBy(desc("last")))
    previous_listings = (
        listing_summaries.withColumn("recency", recency_rank)
        .filter(col("recency") == 2)
        .select("sku", col("last.last_poll").alias("last_other_listing_poll"))
    )
    return sku_summaries.join(previous_listings, "sku", "left").select(
        "sku", "last.*", "first_stocked_poll", "last_other_listing_poll"
    )


def merge_summary_columns(prior: Column) -> dict[str, Column]:
    """Return the columns that merge a summary row with the nullable `prior` summary struct."""
    current_poll = struct(*LAST_POLL_COLUMNS)
    prior_poll = when(
        prior.isNotNull(),
        struct(*(prior[name].alias(name) for name in LAST_POLL_COLUMNS)),
    )
    newer = greatest(current_poll, prior_poll)
    older = least(current_poll, prior_poll)
    old_listing_poll = when(
        ~older["asin"].eqNullSafe(newer["asin"]), older["last_poll"]
    )
    return {name: newer[name] for name in LAST_POLL_COLUMNS} | {
        "first_stocked_poll": least("first_stocked_poll", prior["first_stocked_poll"]),
        "last_other_listing_poll": greatest(
            "last_other_listing_poll",
            prior["last_other_listing_poll"],
            old_listing_poll,
        ),
    }


def qualifying_listing_change(summary: Column) -> Column:
    """Return the last poll under another listing if it qualifies, otherwise null.

    All polls qualify for an `established` SKU, one that had stock and listing rows before its
    first poll. For other SKUs, only polls at or after the first poll with stock qualify.
    """
    other_poll = summary["last_other_listing_poll"]
    return when(
        summary["established"] | (other_poll >= summary["first_stocked_poll"]),
        other_poll,
    )
