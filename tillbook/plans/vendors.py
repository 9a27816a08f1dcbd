"""Data quality checks for the vendor directory and the catalog's references to it.

Vendor names are compared ignoring case and trailing spaces. Accents and other whitespace are
significant.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, length, lit, struct

from tillbook.functions.columns import first_match, fill_null
from tillbook.functions.text import folded
from tillbook.operators.joins import lookup_join
from tillbook.operators.near_names import find_fuzzy_matches
from tillbook.operators.unions import union_by_name
from tillbook.schemas import (
    CATALOG,
    MAX_NAME_LENGTH,
    MAX_TITLE_LENGTH,
    VENDOR_DIRECTORY,
)
from tillbook.sources.tables import TableSource, Tables, open_tables
from tillbook.storage.scratch import materialize

MAX_EDIT_DISTANCE = 2


def _get_distinct_vendor_names(tables: Tables) -> DataFrame:
    """Return each normalized vendor name in the directory or catalog, with stats from both."""
    normalized_name = folded("vendor_name").alias("name")
    is_name_too_long = length("vendor_name") > MAX_NAME_LENGTH
    is_too_long = is_name_too_long | (length("description") > MAX_TITLE_LENGTH)
    name_sources = [
        tables.read(VENDOR_DIRECTORY).select(
            normalized_name, "id", is_too_long.alias("too_long")
        ),
        tables.read(CATALOG).select(normalized_name, lit(True).alias("is_sku")),
    ]
    return (
        union_by_name(name_sources)
        .dropna(subset="name")
        .groupBy("name")
        .agg(
            F.min("id").alias("vendor_id"),
            count("id").alias("entry_count"),
            count("is_sku").alias("sku_count"),
            fill_null(bool_or("too_long"), False).alias("too_long"),
        )
    )


def audit_vendor_directory(
    spark: SparkSession, source: TableSource, *, max_distance: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Flag missing, duplicate and near-duplicate vendor names across the directory and catalog.

    `status` is `missing` with no directory entry, `listed` with one and `repeated` with several;
    `vendor_id` is the lowest entry ID. `too_long` flags names with an entry over the length limits.
    `near_count` counts the other directory names within `max_distance` edits, which are likely
    misspellings. `nearest_name` is the closest of them, with ties broken by code point order.
    """
    names = materialize(_get_distinct_vendor_names(open_tables(spark, source)))
    entry_count = col("entry_count")
    # Materialize so tasks holding the candidate pairs don't also hold the tables of later joins.
    fuzzy_matches = materialize(
        find_fuzzy_matches(names.withColumn("is_target", entry_count > 0), max_distance)
        .groupBy("name")
        .agg(
            count("*").alias("near_count"),
            F.min(struct("distance", "other")).alias("best"),
        )
    )
    status = first_match(
        {"missing": entry_count == 0, "listed": entry_count == 1}, "repeated"
    )
    return names.join(fuzzy_matches, "name", "left").select(
        "name",
        status.alias("status"),
        *names.columns[1:],
        fill_null("near_count", 0).alias("near_count"),
        col("best.other").alias("nearest_name"),
        col("best.distance").alias("nearest_distance"),
    )


def link_skus_to_vendors(
    spark: SparkSession, source: TableSource, *, max_distance: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Link each SKU to a vendor directory entry by exact, normalized or fuzzy name match.

    `link` is `exact` for an identical name and `folded` for a match ignoring case and trailing
    spaces. Otherwise the reference is broken: `suggested` gives the nearest name within
    `max_distance` edits, `unknown` has no match, and `none` is a SKU without a vendor. If several
    entries match, `vendor_id` and `listed_name` come from the one with the lowest ID.
    """
    tables = open_tables(spark, source)
    directory = tables.read(VENDOR_DIRECTORY).withColumn("name", folded("vendor_name"))
    entry = struct(
        col("id").alias("vendor_id"), col("vendor_name").alias("listed_name")
    )

    def build_vendor_lookup(key_col: str, join_key: str, link_type: str) -> DataFrame:
        return directory.groupBy(col(key_col).alias(join_key)).agg(
            F.min(entry).alias(link_type)
        )

    skus = tables.read(CATALOG).select("sku", "vendor_name")
    audit = audit_vendor_directory(spark, tables, max_distance=max_distance)
    link_types = ("exact", "folded", "suggested")
    link_type = first_match(
        {name: col(name).isNotNull() for name in link_types}, "unknown"
    )
    name_mapping = (
        skus.select("vendor_name", folded("vendor_name").alias("name"))
        .distinct()
        .join(audit.select("name", "nearest_name"), "name")
        .join(
            build_vendor_lookup("vendor_name", "vendor_name", "exact"),
            "vendor_name",
            "left",
        )
        .join(build_vendor_lookup("name", "name", "folded"), "name", "left")
        .join(
            build_vendor_lookup("name", "nearest_name", "suggested"),
            "nearest_name",
            "left",
        )
        .select(
            "vendor_name", link_type.alias("link"), coalesce(*link_types).alias("entry")
        )
    )
    linked = lookup_join(
        skus, materialize(name_mapping), ["vendor_name"], "left", spread_by=["sku"]
    )
    return linked.select(
        "sku", "vendor_name", fill_null("link", "none").alias("link"), "entry.*"
    )
