"""Inbound shipment reports: unit totals, freight fees, shortages and lead times."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, struct, when

from tillbook.functions.columns import fill_null
from tillbook.functions.money import money_sum
from tillbook.functions.text import folded, contains_ignore_case
from tillbook.functions.times import SECONDS_PER_HOUR, truncate_to_date, seconds_between
from tillbook.operators.costing import with_cost_on_day
from tillbook.operators.inbound import (
    DAYTIME_RUN,
    get_effective_items,
    extract_item_polls,
)
from tillbook.operators.joins import join_on, lookup_join
from tillbook.operators.latest import get_latest_records
from tillbook.operators.running import compute_exact_medians
from tillbook.schemas import (
    EXPENSE_EVENTS,
    INBOUND_FEED,
    INBOUND_ITEMS,
    INBOUND_QUANTITIES,
    MONEY_TOTAL,
    POLL_ORDER,
    SKU_COSTS,
)
from tillbook.sources.inbound_feed import (
    explode_items,
    parse_shipment_polls,
    with_parsed_items,
)
from tillbook.sources.tables import TableSource, Tables, open_tables
from tillbook.storage.scratch import materialize
from tillbook.vocabulary import TRACKED_SHIPMENT_STATUSES

DISPATCHED_STATUS = "SHIPPED"
CLOSED = "CLOSED"
ARRIVED_STATUSES = ("RECEIVING", CLOSED)


def _read_inbound_fees(tables: Tables) -> DataFrame:
    return tables.read(EXPENSE_EVENTS).filter(contains_ignore_case("type", "Inbound"))


def _read_shipment_lines(tables: Tables) -> DataFrame:
    """Read the inbound items table if it exists; otherwise derive its rows from the feed."""
    if tables.has(INBOUND_ITEMS):
        return tables.read(INBOUND_ITEMS)
    records = parse_shipment_polls(tables.read(INBOUND_FEED), TRACKED_SHIPMENT_STATUSES)
    return get_effective_items(
        extract_item_polls(records.withColumn("run", lit(DAYTIME_RUN)))
    )


def inbound_fee_totals(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return all-time totals of the marketplace's inbound shipping fees by type."""
    fees = _read_inbound_fees(open_tables(spark, source))
    return fees.groupBy(folded("type").alias("type")).agg(
        money_sum("total").alias("total")
    )


def inbound_unit_totals(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return a single row with the total units shipped to and received by the warehouses."""
    return _read_shipment_lines(open_tables(spark, source)).agg(
        F.sum("quantity_shipped").alias("shipped"),
        F.sum("quantity_received").alias("received"),
    )


def allocate_inbound_fees(spark: SparkSession, source: TableSource) -> DataFrame:
    """Allocate inbound fees to SKUs pro rata by units shipped, unrounded to preserve the total."""
    tables = open_tables(spark, source)
    units_by_sku = materialize(
        _read_shipment_lines(tables)
        .groupBy("sku")
        .agg(F.sum("quantity_shipped").alias("shipped_units"))
        .filter(col("shipped_units") > 0)
    )
    total_fees = (
        _read_inbound_fees(tables).agg(money_sum("total").cast("double")).scalar()
    )
    total_units = units_by_sku.agg(F.sum("shipped_units")).scalar()
    return units_by_sku.withColumn("fee_per_unit", total_fees / total_units).withColumn(
        "allocated_fee", col("fee_per_unit") * col("shipped_units")
    )


def normalize_inbound_lists(spark: SparkSession, source: TableSource) -> DataFrame:
    """Explode item lists of any `shape` to one row per item; records with no items keep one row."""
    records = (
        open_tables(spark, source).read(INBOUND_FEED).dropDuplicates(["record_id"])
    )
    return explode_items(with_parsed_items(records), keep_empty=True).select(
        "record_id", "item_pos", "shipment_id", "shape", "sku", *INBOUND_QUANTITIES
    )


def inbound_shortages(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return closed shipments' SKUs with fewer units received than shipped, valuing the loss at cost."""
    tables = open_tables(spark, source)
    records = (
        tables.read(INBOUND_FEED)
        .filter(col("shipment_id").isNotNull())
        .select(
            "shipment_id",
            *POLL_ORDER,
            when(col("shipment_status") == CLOSED, col("item_data")).alias("item_data"),
        )
    )
    latest_records = get_latest_records(records, ["shipment_id"], POLL_ORDER)
    shortages = materialize(
        explode_items(with_parsed_items(latest_records))
        .dropna(subset=["sku", "quantity_shipped", "quantity_received"])
        .groupBy("shipment_id", "sku", truncate_to_date("polled_at").alias("day"))
        .agg(
            F.sum("quantity_shipped").alias("shipped"),
            F.sum("quantity_received").alias("received"),
        )
        .withColumn("missing_units", col("shipped") - col("received"))
        .filter(col("missing_units") > 0)
    )
    costs = with_cost_on_day(
        shortages.select("sku", "day").distinct(), tables.read(SKU_COSTS)
    )
    return (
        lookup_join(shortages, costs, ["sku", "day"], spread_by=["shipment_id"])
        .withColumn(
            "missing_value", (col("missing_units") * col("cost")).cast(MONEY_TOTAL)
        )
        .drop("day", "cost")
    )


def _compute_transit_times(feed: DataFrame) -> DataFrame:
    """Return each dispatched shipment's latest `destination` and transit `seconds` (null if pending)."""
    polls = feed.filter(col("shipment_id").isNotNull())
    status = col("shipment_status")
    polled_at = col("polled_at")
    dispatches = (
        polls.filter(status == DISPATCHED_STATUS)
        .groupBy("shipment_id")
        .agg(F.min(polled_at).alias("dispatch"))
    )
    polls_since_dispatch = lookup_join(
        polls,
        dispatches,
        ["shipment_id"],
        spread_by=["record_id"],
        condition=polled_at >= col("dispatch"),
    )
    received_at = F.min(
        when(status.isin(*ARRIVED_STATUSES) & (polled_at > col("dispatch")), polled_at)
    )
    return (
        polls_since_dispatch.groupBy("shipment_id", "dispatch")
        .agg(
            max_by("destination", struct(*POLL_ORDER)).alias("destination"),
            received_at.alias("receipt"),
        )
        .select("destination", seconds_between("dispatch", "receipt").alias("seconds"))
    )


def inbound_lead_times(spark: SparkSession, source: TableSource) -> DataFrame:
    """Summarize hours from dispatch to receipt per warehouse, and count shipments still in transit."""
    shipments = materialize(
        _compute_transit_times(open_tables(spark, source).read(INBOUND_FEED))
    )
    warehouse_stats = shipments.groupBy("destination").agg(
        count("*").alias("shipments"),
        F.sum("seconds").alias("sum"),
        F.max("seconds").alias("max"),
    )
    medians = compute_exact_medians(shipments, ["destination"], "seconds")
    received_count = fill_null("value_count", 0)
    metrics_in_seconds = {
        "mean_hours": col("sum").cast("double") / col("value_count"),
        "median_hours": (col("lower_median") + col("upper_median")).cast("double") / 2,
        "max_hours": col("max").cast("double"),
    }
    return join_on(
        warehouse_stats, medians, ["destination"], "left", null_safe=True
    ).select(
        "destination",
        received_count.alias("received_count"),
        (col("shipments") - received_count).alias("pending_count"),
        *(
            (value / SECONDS_PER_HOUR).alias(name)
            for name, value in metrics_in_seconds.items()
        ),
    )
