"""Load the vendor list into the books so that catalog files can reference its vendors."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, struct

from tillbook.books.transaction import Transaction
from tillbook.functions.columns import first_match
from tillbook.functions.text import folded
from tillbook.loaders.opening import get_books
from tillbook.loaders.rejects import write_rejects, rejected
from tillbook.operators.joins import lookup_join
from tillbook.operators.merge import Stamp, merge_action
from tillbook.schemas import (
    MAX_NAME_LENGTH,
    MAX_TITLE_LENGTH,
    VENDOR_DIRECTORY,
    VENDORS,
)
from tillbook.sources.tables import FolderLike, open_folder
from tillbook.storage.scratch import materialize


def validate_entries(entries: DataFrame, vendors: DataFrame) -> DataFrame:
    """Add each entry's `fault`, the `kept_id` retained for its name and the `stored` vendor row."""
    length_checks = {
        "name_too_long": length("vendor_name") > MAX_NAME_LENGTH,
        "description_too_long": length("vendor_description") > MAX_TITLE_LENGTH,
    }
    normalized_name = folded("vendor_name").alias("name")
    entries = entries.withColumnRenamed("description", "vendor_description").select(
        "*", normalized_name
    )
    existing_vendors = vendors.groupBy(normalized_name).agg(
        F.min(struct(*vendors.columns)).alias("stored")
    )
    first_valid_entries = (
        entries.filter(first_match(length_checks).isNull())
        .groupBy("name")
        .agg(F.min("id").alias("kept_id"))
        .join(existing_vendors, "name", "left")
    )
    rejection_reason = first_match(
        length_checks | {"repeated": col("id") != col("kept_id")}
    )
    matched = lookup_join(
        entries, first_valid_entries, ["name"], "left", spread_by=["id"]
    )
    return matched.withColumn("fault", rejection_reason)


def apply_vendor_entries(transaction: Transaction, entries: DataFrame) -> DataFrame:
    """Insert new vendors, update changed descriptions and return each entry's `outcome`."""
    outcome = coalesce("fault", merge_action(["vendor_description"]))
    validated = validate_entries(entries, transaction.read(VENDORS))
    validated = materialize(validated.withColumn("outcome", outcome))
    canonical_name = {"vendor_name": coalesce("stored.vendor_name", "vendor_name")}
    changed = validated.filter(col("outcome").isin("inserted", "updated"))
    transaction.upsert(
        VENDORS, changed.withColumns(canonical_name | transaction.stamp.on_merge())
    )
    rejects = rejected(
        validated,
        "fault",
        target=VENDORS.name,
        origin=lit(VENDOR_DIRECTORY.name),
        identity=["id"],
        content=list(VENDORS.columns),
    )
    write_rejects(transaction, rejects)
    return validated.select("id", "vendor_name", "outcome", "kept_id")


def load_vendor_directory(
    spark: SparkSession,
    inputs: FolderLike,
    *,
    books: str | None = None,
    stamp: Stamp | None = None
) -> DataFrame:
    """Upsert vendors from the vendor list and return the outcome of each entry.

    Names are deduplicated ignoring case and trailing spaces. The first entry within the length
    limits is kept and marked `inserted`, `updated` or `unchanged`; duplicates are marked `repeated`
    and reference it in `kept_id`. An existing vendor keeps its stored spelling, which catalog files
    must use. Vendors are never deleted, and the job is idempotent.
    """
    load = partial(
        apply_vendor_entries, entries=open_folder(spark, inputs).read(VENDOR_DIRECTORY)
    )
    return get_books(spark, books).update("load_vendors", load, stamp).result
