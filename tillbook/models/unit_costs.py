"""Impute unit costs for sold SKUs that have none.

Log cost is modeled as a linear function of the SKU's log price and log fees, plus its vendor's
mean residual. SKUs are assigned to folds by hash, and each fold is predicted from the other folds
only. A SKU's own cost therefore never leaks into its estimate, and the errors on known costs
measure the out-of-sample accuracy of the imputed values.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    max_by,
    pmod,
    sequence,
)

from tillbook.functions.columns import fill_null
from tillbook.functions.ledger import is_sale
from tillbook.models.regression import fit_ridge, compute_gram_matrices
from tillbook.operators.joins import lookup_join
from tillbook.schemas import CATALOG, LEDGER, SKU_COSTS
from tillbook.sources.tables import TableSource, Tables, open_tables
from tillbook.storage.scratch import materialize

NUM_FOLDS = 10

# Prior coefficient for each feature: assume that a unit costs half its price.
PRIOR_COEFFICIENTS = {
    "constant": math.log(0.5),
    "log_price": 1.0,
    "log_fba_fee": 0.0,
    "log_selling_fee": 0.0,
}

# Number of SKUs with a known cost at which a vendor's mean residual gets 50% weight.
VENDOR_PRIOR_SKUS = 2

MIN_AMOUNT = 0.01
MAX_COST = 1e11


def _per_unit(amount_column: str) -> Column:
    return F.sum(amount_column).cast("double") / F.sum("quantity")


def _clipped_log(amount: Column) -> Column:
    return log(greatest(amount, lit(MIN_AMOUNT)))


def _build_sku_features(tables: Tables) -> DataFrame:
    """Build one row per sold SKU with its features, fold and log cost (if known and positive)."""
    latest_costs = (
        tables.read(SKU_COSTS)
        .groupBy("sku")
        .agg(max_by("cost", "start_date").alias("known_cost"))
    )
    return (
        tables.read(LEDGER)
        .filter(is_sale() & (col("quantity") > 0))
        .groupBy("sku")
        .agg(
            _per_unit("product_charges").alias("unit_price"),
            _clipped_log(_per_unit("product_charges")).alias("log_price"),
            _clipped_log(-_per_unit("fba_fees")).alias("log_fba_fee"),
            _clipped_log(-_per_unit("selling_fees")).alias("log_selling_fee"),
        )
        .join(latest_costs, "sku", "left")
        .join(tables.read(CATALOG).select("sku", "vendor_name"), "sku", "left")
        .withColumns(
            {
                "constant": lit(1.0),
                "log_cost": log("known_cost"),
                "fold": pmod(F.hash("sku"), lit(NUM_FOLDS)),
            }
        )
    )


def _out_of_fold_log_cost(training: DataFrame) -> Column:
    """Return the linear prediction of log cost, fitted with the row's `fold` held out."""
    gram_matrices = compute_gram_matrices(
        training, list(PRIOR_COEFFICIENTS), "log_cost", lit(1.0), col("fold")
    )
    prior = list(PRIOR_COEFFICIENTS.values())
    models = [
        fit_ridge(
            (matrix for fold, matrix in gram_matrices.items() if fold != held_out_fold),
            prior,
        )
        for held_out_fold in range(NUM_FOLDS)
    ]
    return sum(
        lit(list(coefs_by_fold))[col("fold")] * col(feature)
        for feature, coefs_by_fold in zip(
            PRIOR_COEFFICIENTS, zip(*models, strict=True), strict=True
        )
    )


def _compute_vendor_residuals(
    training: DataFrame, linear_prediction: Column
) -> DataFrame:
    """For each vendor and fold, compute the smoothed mean residual of its SKUs in the other folds.

    The model is linear, so the sum of residuals can be derived from the feature and label sums.
    """
    sums = [F.sum(name).alias(name) for name in (*PRIOR_COEFFICIENTS, "log_cost")]
    other_folds = array_remove(sequence(lit(0), lit(NUM_FOLDS - 1)), col("fold"))
    sku_count = col("constant")
    mean_residual = (col("log_cost") - linear_prediction) / (
        sku_count + VENDOR_PRIOR_SKUS
    )
    return (
        training.groupBy("vendor_name", "fold")
        .agg(*sums)
        .withColumn("fold", explode(other_folds))
        .groupBy("vendor_name", "fold")
        .agg(*sums)
        .select("vendor_name", "fold", mean_residual.alias("deviation"))
    )


def estimate_missing_costs(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return each sold SKU's mean price, latest known cost and out-of-fold cost estimate."""
    skus = materialize(_build_sku_features(open_tables(spark, source)))
    training = skus.filter(col("log_cost").isNotNull())
    linear_prediction = _out_of_fold_log_cost(training)
    vendor_residuals = _compute_vendor_residuals(training, linear_prediction)
    estimate = least(
        exp(linear_prediction + fill_null("deviation", 0.0)), lit(MAX_COST)
    )
    return lookup_join(
        skus, vendor_residuals, ["vendor_name", "fold"], "left", spread_by=["sku"]
    ).select(
        "sku", "unit_price", "known_cost", F.round(estimate, 4).alias("estimated_cost")
    )
