"""Tests that the models beat naive baselines on held-out data and have no target leakage."""

import statistics
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, when

from tests.rows import EMPTY_TABLES, at, event
from tests.support import bag, collect_as_dict, run_sql, write_tables
from tillbook import defaults, schemas
from tillbook.functions.ledger import is_refund
from tillbook.functions.ledger_sql import IS_REFUND, IS_SALE, NET_UNITS
from tillbook.functions.times import timestamp_literal
from tillbook.models.demand import forecast_sku_demand
from tillbook.models.expense_types import suggest_expense_types
from tillbook.models.refunds import predict_refunds
from tillbook.models.unit_costs import estimate_missing_costs
from tillbook.sources.tables import TableFolder, Tables


class ModifiedSource(Tables):
    """Table source wrapper that applies a transformation to one table on read."""

    def __init__(self, tables, table, transform):
        self.tables = tables
        self.table = table
        self.alter = transform

    def read(self, table):
        df = self.tables.read(table)
        return self.alter(df) if table is self.table else df


@pytest.fixture(scope="module")
def tables(spark, sample_data):
    return TableFolder(spark, str(sample_data / "sf0.1"))


def test_demand_forecast(spark, tables):
    forecast_df = forecast_sku_demand(spark, tables)
    _, expected_rows = run_sql(
        tables.path,
        f"""SELECT sku, sum(units) FILTER (age >= 0 AND age < 180) * 28 / 180 AS baseline,
            coalesce(sum(units) FILTER (age >= -28 AND age < 0), 0)
        FROM (
            SELECT sku, {NET_UNITS} AS units,
                epoch(TIMESTAMP '{defaults.FORECAST_CUTOFF}' - posted_dt) / 86400 AS age
            FROM financial_shipment_events
        ) GROUP BY sku HAVING baseline IS NOT NULL""",
    )
    assert bag(forecast_df.drop("forecast_units")) == bag(expected_rows)

    rows = forecast_df.collect()
    model_error, baseline_error = (
        sum(abs(row[prediction_col] - row.actual_units) for row in rows)
        for prediction_col in ("forecast_units", "baseline_units")
    )
    assert model_error < 0.95 * baseline_error

    is_historical = col("posted_dt") <= timestamp_literal(defaults.FORECAST_CUTOFF)
    history_only_df = forecast_sku_demand(
        spark,
        ModifiedSource(tables, schemas.LEDGER, lambda df: df.where(is_historical)),
    )
    assert collect_as_dict(history_only_df, "sku", "forecast_units") == collect_as_dict(
        forecast_df, "sku", "forecast_units"
    )


def test_cost_estimates(spark, tables):
    estimates_df = estimate_missing_costs(spark, tables)
    _, expected_rows = run_sql(
        tables.path,
        f"""SELECT sku, sum(product_charges) / sum(quantity),
            (SELECT arg_max(cost, start_date) FROM sku_costs c WHERE c.sku = e.sku)
        FROM financial_shipment_events e WHERE {IS_SALE} AND quantity > 0 GROUP BY sku""",
    )
    assert bag(estimates_df.drop("estimated_cost")) == bag(expected_rows)

    rows = estimates_df.collect()
    assert all(0 <= row.estimated_cost < 1e6 for row in rows)
    cost_pairs = [
        (float(row.known_cost), row.estimated_cost)
        for row in rows
        if row.known_cost is not None
    ]
    median_cost = statistics.median(cost for cost, _ in cost_pairs)
    model_error = sum(abs(cost - estimate) for cost, estimate in cost_pairs)
    assert model_error < 0.4 * sum(abs(cost - median_cost) for cost, _ in cost_pairs)

    inflated_cost = when(col("sku") == defaults.SKU, 90_000).otherwise(col("cost"))
    modified_source = ModifiedSource(
        tables, schemas.SKU_COSTS, lambda df: df.withColumn("cost", inflated_cost)
    )
    before = {row.sku: row.estimated_cost for row in rows}
    after = collect_as_dict(
        estimate_missing_costs(spark, modified_source), "sku", "estimated_cost"
    )
    assert after[defaults.SKU] == before[defaults.SKU] and after != before


def test_refund_probabilities(spark, tables):
    sales_pdf = predict_refunds(spark, tables).toPandas()
    _, expected_rows = run_sql(
        tables.path,
        f"""SELECT id, (source_order_id, sku) IN (
            SELECT (source_order_id, sku) FROM financial_shipment_events WHERE {IS_REFUND}
        ) FROM financial_shipment_events
        WHERE {IS_SALE} AND strftime(posted_dt, '%Y-%m') IN ('2025-03', '2025-04')""",
    )
    assert bag(zip(sales_pdf.id, sales_pdf.refunded)) == bag(expected_rows)

    probability = sales_pdf.refund_probability
    refunded = sales_pdf.refunded
    mean_negatives_ranked_lower = (
        probability.rank()[refunded].mean() - (refunded.sum() + 1) / 2
    )
    assert mean_negatives_ranked_lower / (~refunded).sum() > 0.65
    assert probability.between(0, 1).all()
    assert probability.sum() == pytest.approx(refunded.sum(), rel=0.15)

    is_not_future_refund = ~is_refund() | (
        col("posted_dt") < timestamp_literal(defaults.REFUND_CUTOFF)
    )
    no_future_refunds_df = predict_refunds(
        spark,
        ModifiedSource(
            tables, schemas.LEDGER, lambda df: df.where(is_not_future_refund)
        ),
    )
    assert collect_as_dict(no_future_refunds_df, "id", "refund_probability") == dict(
        zip(sales_pdf.id, probability)
    )


def test_expense_type_suggestions(spark, tables):
    suggestions_df = suggest_expense_types(spark, tables)
    labeled_rows = [
        row for row in suggestions_df.collect() if row.known_type is not None
    ]
    correct_count = sum(row.suggested_type == row.known_type for row in labeled_rows)
    majority_class_count = max(Counter(row.known_type for row in labeled_rows).values())
    assert correct_count - majority_class_count > 0.4 * len(labeled_rows)

    is_held_out = col("expense_datetime") >= timestamp_literal(defaults.EXPENSE_CUTOFF)
    masked_type = when(is_held_out, "Other").otherwise(col("type"))
    masked_source = ModifiedSource(
        tables, schemas.EXPENSES, lambda df: df.withColumn("type", masked_type)
    )
    expected = collect_as_dict(suggestions_df, "id", "suggested_type")
    assert (
        collect_as_dict(
            suggest_expense_types(spark, masked_source), "id", "suggested_type"
        )
        == expected
    )


PREDICTION_CHECKS = {
    forecast_sku_demand: "forecast_units BETWEEN 0 AND 1e9",
    estimate_missing_costs: "estimated_cost BETWEEN 0 AND 1e11",
    predict_refunds: "refund_probability BETWEEN 0 AND 1",
}


@pytest.mark.parametrize("job", PREDICTION_CHECKS)
def test_predictions_are_finite_on_dirty_data_and_cold_start(
    spark, dirty_folder, tmp_path, job
):
    cold_start_events = [event(1, "A", "2025-04-30", product_charges=9)]
    for data_dir in (
        dirty_folder,
        write_tables(tmp_path, EMPTY_TABLES | {schemas.LEDGER: cold_start_events}),
    ):
        assert set(bag(job(spark, data_dir).selectExpr(PREDICTION_CHECKS[job]))) == {
            (True,)
        }


def test_expense_type_suggestion_requires_a_labeled_example(spark, tmp_path):
    unlabeled_expense = (1, "shop", at("2024-01-01"), None, None, Decimal(0))
    data_dir = write_tables(tmp_path, {schemas.EXPENSES: [unlabeled_expense]})
    assert suggest_expense_types(spark, data_dir).collect() == [(1, None, None)]
    write_tables(
        tmp_path,
        {schemas.EXPENSES: [(2, "shop", at("2024-01-01"), "RENT ", "x", Decimal(-5))]},
    )
    assert suggest_expense_types(spark, data_dir).collect() == [(1, None, "rent")]
