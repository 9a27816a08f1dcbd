"""Forecast each SKU's demand for the next four weeks.

The buying report assumes that a SKU keeps selling at its 180-day average rate. This model instead
learns a weight for each part of that history, training on all SKUs at four-week cutoffs across the
whole ledger. Most SKUs sell only a few units, so their median monthly demand is below the mean.
To correct for this, the model also learns an offset to subtract before rounding.
"""

from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    when,
)

from tillbook import defaults
from tillbook.functions.columns import fill_null
from tillbook.functions.ledger import net_units
from tillbook.functions.times import timestamp_literal, seconds_between
from tillbook.models.regression import fit_ridge, compute_gram_matrices
from tillbook.schemas import LEDGER
from tillbook.sources.tables import TableSource, open_tables
from tillbook.storage.scratch import materialize

HORIZON_DAYS = 28
HISTORY_DAYS = 180
SECONDS_PER_DAY = 86_400

# A cutoff's lookback window spans this many additional periods. The ledger's earliest periods have
# incomplete history and would bias the model against older sales, so they are down-weighted.
HISTORY_PERIODS = HISTORY_DAYS // HORIZON_DAYS
SHORT_HISTORY_WEIGHT = 0.05

# History is bucketed by age in days. The sales rate in each bucket is one feature.
AGE_BUCKETS = tuple(pairwise((0, 14, 28, 56, 112, HISTORY_DAYS)))
SALES_RATE_FEATURES = tuple(
    f"pace_{min_age}_{max_age}" for min_age, max_age in AGE_BUCKETS
)
UNIFORM_RATE_WEIGHTS = tuple(
    (max_age - min_age) / HISTORY_DAYS for min_age, max_age in AGE_BUCKETS
)

ROUNDING_OFFSETS = tuple(tenths / 10 for tenths in range(16))


def _build_examples(ledger: DataFrame, cutoff: datetime) -> DataFrame:
    """Build one row per SKU and historical cutoff, `periods_back` horizons before `cutoff`.

    Events are pre-aggregated by SKU and age in days. Each aggregate is then exploded to the few
    cutoffs whose lookback window or horizon contains it, so work scales linearly with the ledger.
    """
    days_back = floor(
        seconds_between("posted_dt", timestamp_literal(cutoff)) / SECONDS_PER_DAY
    )
    age = col("days_back") - col("periods_back") * HORIZON_DAYS
    earliest_cutoff = floor(col("days_back") / HORIZON_DAYS) + 1
    latest_cutoff = floor((col("days_back") - HISTORY_DAYS) / HORIZON_DAYS) + 1

    def sum_units(min_age: int, max_age: int) -> Column:
        return F.sum(
            when((age >= min_age) & (age < max_age), col("units")).otherwise(0)
        )

    def sales_rate(min_age: int, max_age: int) -> Column:
        return sum_units(min_age, max_age) * HORIZON_DAYS / (max_age - min_age)

    cutoffs = sequence(greatest(latest_cutoff, lit(0)), earliest_cutoff)
    return (
        ledger.groupBy("sku", days_back.cast("bigint").alias("days_back"))
        .agg(F.sum(net_units()).alias("units"))
        .filter(col("days_back") >= -HORIZON_DAYS)
        .withColumn("periods_back", explode(cutoffs))
        .groupBy("sku", "periods_back")
        .agg(
            bool_or(age >= 0).alias("has_history"),
            sales_rate(0, HISTORY_DAYS).alias("baseline_units"),
            sum_units(-HORIZON_DAYS, 0).alias("actual_units"),
            *(
                sales_rate(*bucket).alias(name)
                for name, bucket in zip(SALES_RATE_FEATURES, AGE_BUCKETS, strict=True)
            ),
        )
        .filter("has_history")
    )


def _round_to_units(prediction: Column, offset: float) -> Column:
    return greatest(F.round(prediction - offset), lit(0.0))


def _select_rounding_offset(training: DataFrame, prediction: Column) -> float:
    """Return the rounding offset that minimizes weighted absolute error on the training set."""
    residuals = (
        _round_to_units(prediction, offset) - col("actual_units")
        for offset in ROUNDING_OFFSETS
    )
    weighted_errors = (F.abs(residual) * col("trust") for residual in residuals)
    total_errors = training.agg(
        *(fill_null(F.sum(error), 0) for error in weighted_errors)
    ).first()
    return ROUNDING_OFFSETS[total_errors.index(min(total_errors))]


def forecast_sku_demand(
    spark: SparkSession,
    source: TableSource,
    *,
    cutoff: datetime = defaults.FORECAST_CUTOFF,
) -> DataFrame:
    """Return each SKU's 28-day forecast of net units, with the flat baseline and actuals.

    All events up to the cutoff are used for training; later events only populate `actual_units`.
    """
    examples = materialize(
        _build_examples(open_tables(spark, source).read(LEDGER), cutoff)
    )
    (max_periods_back,) = examples.agg(fill_null(F.max("periods_back"), 0)).first()
    has_full_history = col("periods_back") < max_periods_back - HISTORY_PERIODS
    history_weight = when(has_full_history, 1.0).otherwise(SHORT_HISTORY_WEIGHT)
    training = examples.filter(col("periods_back") > 0).withColumn(
        "trust", history_weight
    )

    # The variance of a count is about its mean; this keeps best sellers from dominating the fit.
    sample_weight = col("trust") / (F.abs("baseline_units") + 0.5)
    gram_matrices = compute_gram_matrices(
        training, SALES_RATE_FEATURES, "actual_units", sample_weight, lit(0)
    )
    coefficients = fit_ridge(gram_matrices.values(), UNIFORM_RATE_WEIGHTS)
    prediction = sum(
        col(feature) * coef
        for feature, coef in zip(SALES_RATE_FEATURES, coefficients, strict=True)
    )

    offset = _select_rounding_offset(training, prediction)
    return examples.filter(col("periods_back") == 0).select(
        "sku",
        "baseline_units",
        "actual_units",
        _round_to_units(prediction, offset).alias("forecast_units"),
    )
