"""SKU lookups and per-SKU reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit

from tillbook import defaults
from tillbook.functions import formatting
from tillbook.functions.columns import sum_columns
from tillbook.functions.ledger import BUYER_TAXES
from tillbook.functions.money import money, money_sum
from tillbook.functions.text import matches_label
from tillbook.operators.components import connected_components
from tillbook.operators.joins import lookup_join
from tillbook.operators.unions import union_by_name
from tillbook.schemas import CATALOG, INVENTORY_FEED, LEDGER, MONEY, SKU_COSTS, SKUS
from tillbook.sources.tables import TableSource, open_tables
from tillbook.storage.scratch import materialize
from tillbook.vocabulary import UNKNOWN_PLACEHOLDER


def sku_details(
    spark: SparkSession, source: TableSource, *, sku: str = defaults.SKU
) -> DataFrame:
    """Return a SKU with its vendor details, or no rows if it has no vendor."""
    catalog = open_tables(spark, source).read(CATALOG)
    return catalog.filter((col("sku") == sku) & col("vendor_name").isNotNull()).select(
        "sku", "description", "vendor_name", "vendor_description"
    )


def sku_cost_history(
    spark: SparkSession, source: TableSource, *, sku: str = defaults.SKU
) -> DataFrame:
    """Return a SKU's effective-dated cost records as stored."""
    return open_tables(spark, source).read(SKU_COSTS).filter(col("sku") == sku)


def to_order_report(events: DataFrame) -> DataFrame:
    """Map ledger events to the marketplace's order report schema."""
    return events.select(
        "id",
        col("posted_dt").alias("order_datetime"),
        "sku",
        "source_order_id",
        col("event_type").alias("type"),
        "quantity",
        col("product_charges").alias("product_sales"),
        col("shipping_charges").alias("shipping_credits"),
        col("giftwrap_charges").alias("gift_wrap_credits"),
        "promotional_rebates",
        money(sum_columns(BUYER_TAXES)).alias("sales_tax_collected"),
        "marketplace_facilitator_tax",
        lit(0).cast(MONEY).alias("transaction_fees"),
        col("other_fees").alias("other"),
        "selling_fees",
        "fba_fees",
    )


def sku_order_lines(
    spark: SparkSession, source: TableSource, *, sku: str = defaults.SKU
) -> DataFrame:
    """Return a SKU's ledger lines in the order report schema, sorted by time with nulls first."""
    events = open_tables(spark, source).read(LEDGER).filter(col("sku") == sku)
    return to_order_report(events).orderBy("order_datetime", "id")


def unknown_skus(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return the catalog SKUs whose vendor or description is still a placeholder."""
    has_placeholder = matches_label("vendor_name", UNKNOWN_PLACEHOLDER) | matches_label(
        "description", UNKNOWN_PLACEHOLDER
    )
    return (
        open_tables(spark, source).read(CATALOG).filter(has_placeholder).select("sku")
    )


def format_sku_report(spark: SparkSession, source: TableSource) -> DataFrame:
    """Format each SKU's all-time totals as display strings, a fixed-width line and an HTML cell."""
    totals = (
        open_tables(spark, source)
        .read(LEDGER)
        .groupBy("sku")
        .agg(
            F.sum("quantity").alias("units"),
            F.sum("product_charges").alias("sales"),
            F.sum("total").alias("net"),
        )
    )
    formatted = totals.select(
        "sku",
        formatting.number_text("units").alias("units_text"),
        formatting.dollar_text("sales").alias("sales_text"),
        formatting.dollar_text("net", places=0).alias("net_text"),
        formatting.format_percent("net", "sales", places=1).alias("kept_text"),
    )
    line = concat(
        formatting.left_aligned("sku", 12),
        formatting.right_aligned("units_text", 10),
        formatting.right_aligned("sales_text", 16),
    )
    cell = formatting.html_cell("sales_text", css_class="money")
    return formatted.withColumns({"text_line": line, "html_cell": cell})


def listing_families(spark: SparkSession, source: TableSource) -> DataFrame:
    """Group SKUs that have ever shared a listing, so relisted products are checked together.

    Each SKU gets an edge only to the minimum SKU of each of its listings, which avoids generating
    all pairs. Only SKUs that share a listing are passed to the connected components search.
    """
    tables = open_tables(spark, source)
    stored = tables.read(SKUS).select(
        "sku", col("active_source.sku_source_id").alias("listing")
    )
    polled = (
        tables.read(INVENTORY_FEED).select("seller_sku", "asin").toDF(*stored.columns)
    )
    sku_listings = materialize(
        union_by_name([stored, polled]).filter(col("sku").isNotNull()).distinct()
    )

    valid_listings = sku_listings.filter(col("listing") != "")
    shared_listings = (
        valid_listings.groupBy("listing")
        .agg(F.min("sku").alias("smallest"), count("*").alias("skus"))
        .filter(col("skus") > 1)
    )
    edges = lookup_join(
        valid_listings, shared_listings, ["listing"], spread_by=["sku"]
    ).select("sku", "smallest")
    components = connected_components(edges).toDF("sku", "family")

    sales = (
        tables.read(LEDGER).groupBy("sku").agg(F.sum("product_charges").alias("sales"))
    )
    members = materialize(
        sku_listings.select("sku")
        .distinct()
        .join(components, "sku", "left")
        .join(sales, "sku", "left")
        .withColumn("family", coalesce("family", "sku"))
    )
    family_totals = members.groupBy("family").agg(
        count("*").alias("family_size"), money_sum("sales").alias("family_sales")
    )
    return lookup_join(
        members.drop("sales"), family_totals, ["family"], spread_by=["sku"]
    )
