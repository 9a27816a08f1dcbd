"""Tests for sweep-line joins on cost intervals and unit ranges against plain Python loops."""

import random
from collections import Counter, defaultdict, deque
from datetime import date, timedelta
from decimal import Decimal

from tests.rows import at, day, event, group
from tests.support import bag, create_df
from tillbook import schemas
from tillbook.operators.costing import with_cost_on_day
from tillbook.plans.receivables import (
    marketplace_receivables,
    match_clawbacks_to_reimbursements,
)
from tillbook.session import clone_session

COST_SCHEMA = schemas.schema_ddl(schemas.SKU_COSTS.columns)


def max_output_rows(plan) -> int:
    """Return the largest output row count of any operator in an executed plan."""
    metric = plan.metrics().get("numOutputRows")
    children = plan.children()
    row_count = metric.get().value() if metric.isDefined() else 0
    return max(
        [
            row_count,
            *(max_output_rows(children.apply(n)) for n in range(children.size())),
        ]
    )


def test_cost_lookup_avoids_row_explosion_with_overlapping_intervals(spark):
    rng = random.Random(6)
    dates = [day("1960-01-01") + timedelta(days=n) for n in range(12_000)]
    costs = []
    for index, start in enumerate(sorted(rng.sample(dates[50:], 10_000))):
        duration_days = rng.choice(
            [-1, 0, 0, 1, 3, 9, 40, 5000 if index % 50 == 49 else 2]
        )
        costs.append(
            ("A", Decimal(index), start, start + timedelta(days=duration_days))
        )
    costs += [("B", Decimal(n), start, None) for n, start in enumerate(dates[1:10_001])]

    expected = {(sku, lookup_date): None for sku in "ABC" for lookup_date in dates}
    for sku, amount, start, end in costs[:10_000]:
        covered_dates = dates[(start - dates[0]).days : (end - dates[0]).days + 1]
        expected |= {(sku, lookup_date): amount for lookup_date in covered_dates}
    expected |= {
        ("B", lookup_date): min(n, 9999) for n, lookup_date in enumerate(dates[1:])
    }
    expected |= {("B", date.min): None, ("B", date.max): 9999}

    session = clone_session(spark, {"spark.sql.adaptive.enabled": "false"})
    keys_df = create_df(session, "sku string, day date", expected)
    result_df = with_cost_on_day(keys_df, create_df(session, COST_SCHEMA, costs))
    assert {
        (sku, lookup_date): amount for sku, lookup_date, amount in result_df.collect()
    } == expected
    plan = result_df._jdf.queryExecution().executedPlan()
    assert len(expected) <= max_output_rows(plan) < 10 * (len(costs) + len(expected))


def test_clawback_allocation_matches_per_unit_fifo_queue(harsh_spark, inputs):
    rng, events = random.Random(7), []
    for event_id in rng.sample(range(400), 400):
        event_type = rng.choice(["Lost", "Damaged", "ClawBack "])
        posted_at = f"2025-01-0{rng.randint(1, 3)} 0{rng.randint(0, 4)}:00"
        sku, units = rng.choice("AAAB"), rng.randint(1, 6) + 3 * (
            event_type == "ClawBack "
        )
        amount = (-3 if event_type == "ClawBack " else 2) * units
        events.append(
            event(
                event_id, sku, posted_at, event_type, quantity=units, other_fees=amount
            )
        )

    queues = defaultdict(deque)
    allocated_units = Counter()
    for row in sorted(events, key=lambda row: (row["posted_dt"], row["id"])):
        queue = queues[row["sku"]]
        for _ in range(row["quantity"]):
            if row["total"] > 0:
                queue.append(row["id"])
            else:
                allocated_units[
                    row["id"], queue.popleft() if queue else None, row["sku"], "USD"
                ] += 1
    ignored_events = [
        event(400, "A", None, "Lost", other_fees=1),
        event(401, "A", "2024-01-01", "REFUND ", other_fees=1),
        event(402, "A", "2024-01-01", "Lost"),
        event(403, "A", "2024-01-01", "Lost", other_fees=1) | {"currency_code": "EUR"},
        event(404, "A", "2025-02-01", "CLAWBACK", quantity=0),
    ]
    folder = inputs({schemas.LEDGER: events + ignored_events})
    result_df = match_clawbacks_to_reimbursements(harsh_spark, folder)
    assert bag(result_df) == bag(
        (*key, units, 3 * units, 0 if key[1] is None else 2 * units)
        for key, units in allocated_units.items()
    )


def test_receivables_roll_forward_through_months_without_activity(spark, inputs):
    successful_transfer = {
        "transfer_status": "Succeeded",
        "fund_transfer_dt": at("2025-04-02"),
    }
    failed_transfer = successful_transfer | {
        "transfer_status": "Failed",
        "beginning_balance": Decimal(3),
    }
    tables = {
        schemas.GROUPS: [
            group(1, "Closed", "2025-01-20", total=100) | successful_transfer,
            group(2, "Closed", "2025-02-03", total=50) | failed_transfer,
        ],
        schemas.LEDGER: [
            event(1, "A", None, product_charges=10),
            event(2, "A", "2025-02-01", product_charges=95),
            event(3, "A", "2025-09-01", group=9, product_charges=1000),
        ],
        schemas.EXPENSE_EVENTS: [
            (1, 1, at("2025-02-02"), None, None, Decimal(-7), "EUR")
        ],
    }
    assert bag(marketplace_receivables(spark, inputs(tables))) == bag(
        [
            ("USD", "2025-01", 10, 0, 0, 10),
            ("USD", "2025-02", 91, 0, 0, 101),
            ("USD", "2025-03", 0, 0, 0, 101),
            ("USD", "2025-04", 0, 100, 2, 3),
        ]
    )
