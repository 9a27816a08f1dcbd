"""Classify an item's charges, fees, promotions and withheld taxes into ledger amount columns.

Amounts are aggregated within each item's arrays, so classification needs no explode or shuffle.
Rules are compiled to SQL predicates on an array element named `entry`.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tillbook.functions.columns import sum_columns
from tillbook.schemas import AMOUNTS
from tillbook.sources.financial_feed import CHARGEBACK_LIST, COMPONENT_LISTS, SALES_LIST

# The widest decimal that Spark can store in a 64-bit long.
ITEM_SUM_TYPE = "decimal(18,2)"


@dataclass(frozen=True)
class ClassificationRule:
    """Map entries of a `type` to an `amount` column. A trailing `%` makes it a prefix match."""

    type: str
    amount: str
    reversals_only: bool = False

    @property
    def condition(self) -> str:
        type_predicate = f"entry.type LIKE '{self.type}'"
        return (
            f"{type_predicate} AND event_list != '{SALES_LIST}'"
            if self.reversals_only
            else type_predicate
        )


# The marketplace's charge and fee types. Reversals are refunds and chargebacks.
RULES = {
    "charges": (
        ClassificationRule("Principal", "product_charges"),
        ClassificationRule("Tax", "product_charges_tax"),
        ClassificationRule("ShippingCharge", "shipping_charges"),
        ClassificationRule("ReturnShipping", "shipping_charges", reversals_only=True),
        ClassificationRule("ShippingTax", "shipping_charges_tax"),
        ClassificationRule("GiftWrap", "giftwrap_charges"),
        ClassificationRule("GiftWrapTax", "giftwrap_charges_tax"),
    ),
    "fees": (
        ClassificationRule("Commission", "selling_fees"),
        ClassificationRule("RefundCommission", "selling_fees", reversals_only=True),
        ClassificationRule("FBA%", "fba_fees"),
        ClassificationRule("ShippingChargeback", "fba_fees", reversals_only=True),
    ),
}

# Fallback columns for entries that match no rule.
DEFAULT_AMOUNT_COLUMNS = {"charges": "product_charges", "fees": "other_fees"}


def _matches_any_sql(rules: Iterable[ClassificationRule]) -> str:
    return f"({' OR '.join(rule.condition for rule in rules) or 'false'}) IS TRUE"


def is_named(component_list: str) -> Column:
    """Return whether the row's charge or fee `entry` matches a classification rule."""
    return expr(_matches_any_sql(RULES[component_list]))


def _filter_entries_sql(component_list: str, amount_column: str) -> str:
    rules = RULES[component_list]
    if amount_column == DEFAULT_AMOUNT_COLUMNS[component_list]:
        predicate = f"NOT {_matches_any_sql(rule for rule in rules if rule.amount != amount_column)}"
    else:
        predicate = _matches_any_sql(
            rule for rule in rules if rule.amount == amount_column
        )
    return f"filter({component_list}, entry -> {predicate})"


def _sum_entries_sql(entries: str) -> str:
    merge_sql = f"(total, entry) -> coalesce(cast(total + entry.amount AS {ITEM_SUM_TYPE}), total)"
    return f"coalesce(aggregate({entries}, cast(0 AS {ITEM_SUM_TYPE}), {merge_sql}), 0)"


def classify_item_amounts(items: DataFrame) -> DataFrame:
    """Replace each order item's four component arrays with the eleven amounts and their `total`.

    Tax withheld on a chargeback is excluded.
    """
    withheld_sql = f"if(event_list = '{CHARGEBACK_LIST}', null, taxes_withheld)"
    entries = {
        "promotional_rebates": "promotions",
        "marketplace_facilitator_tax": withheld_sql,
    }
    for component_list, rules in RULES.items():
        for amount in {
            DEFAULT_AMOUNT_COLUMNS[component_list],
            *(rule.amount for rule in rules),
        }:
            entries[amount] = _filter_entries_sql(component_list, amount)
    return (
        items.selectExpr(
            "*",
            *(f"{_sum_entries_sql(entries[amount])} AS {amount}" for amount in AMOUNTS),
        )
        .withColumn("total", sum_columns(AMOUNTS))
        .drop(*COMPONENT_LISTS)
    )
