"""Derive the final state of the inbound tables from a sequence of polls.

A poll overwrites a shipment's status only when the status differs, and a line's quantities only
when the received quantity differs. The final state therefore comes from the last *change*.

Polls are applied in order of `run`, then time, record and list position.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, minute, second, struct

from tillbook.functions.times import hours_since_epoch
from tillbook.operators.running import get_last_value_change
from tillbook.schemas import INBOUND_ITEMS, INBOUND_QUANTITIES, POLL_ORDER
from tillbook.sources.inbound_feed import item_error, explode_items

# Polls from the flush run are applied after all others.
DAYTIME_RUN, FLUSH_RUN = 0, 1


def _time_buckets() -> list[Column]:
    hour = struct("run", hours_since_epoch("polled_at"))
    return [struct(hour, minute("polled_at"), second("polled_at")), hour]


def extract_item_polls(
    records: DataFrame, catalog_skus_only: bool = False
) -> DataFrame:
    """Return one row per valid item. `records` must have the `items` and `run` columns."""
    return (
        explode_items(records)
        .filter(item_error(catalog_skus_only).isNull())
        .select(
            col("shipment_id").alias("ext_shipment_id"),
            "sku",
            "run",
            *POLL_ORDER,
            "item_pos",
            *INBOUND_QUANTITIES,
        )
    )


def get_effective_items(polls: DataFrame) -> DataFrame:
    """Return the item poll that set the final quantities for each shipment and SKU."""
    order = ["run", *POLL_ORDER, "item_pos"]
    return get_last_value_change(
        polls, INBOUND_ITEMS.key, _time_buckets(), order, "quantity_received"
    )


def get_effective_statuses(polls: DataFrame) -> DataFrame:
    """Return the poll that set the final `condition_name` for each shipment."""
    order = ["run", *POLL_ORDER]
    return get_last_value_change(
        polls, ["ext_shipment_id"], _time_buckets(), order, "condition_name"
    )
