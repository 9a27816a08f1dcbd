"""Tests that each settlement pull is committed atomically."""

import time
from functools import partial

import pytest

from tests.rows import at, event, group, page, sale
from tests.support import bag
from tillbook import schemas
from tillbook.streaming.pulls import load_whole_pulls, stream_whole_pulls

FIRST, SECOND, THIRD = (page(n, "g1", sale(f"o{n}", "A", n)) for n in (1, 2, 3))
PULL = ("g1", at("2025-07-05"))
OPEN_GROUP_TABLES = {
    schemas.GROUPS: [group(1, "Open", "2025-07-01")],
    schemas.LEDGER: [event(1, "A", "2025-07-01", product_charges=100)],
}


@pytest.fixture
def run(spark, inputs, books_folder):
    def run_with_pages(job, *pages, **options):
        return job(
            spark,
            inputs({schemas.FINANCIAL_FEED: pages}),
            books=books_folder,
            **options,
        )

    return run_with_pages


def test_pull_is_emitted_on_inactivity_timeout_without_new_input(run):
    run_stream = partial(run, stream_whole_pulls, gap_seconds=0.001, input_ends=False)
    run_stream(FIRST, page(2, "g2"))
    expected = [(*PULL, 1, 1, 1, 1, 0, 0), ("g2", PULL[1], 1, 0, 0, 0, 0, 0)]
    assert bag(run_stream()) == bag(expected)


def test_gap_seconds_must_be_positive(run):
    with pytest.raises(ValueError, match="longer than 0"):
        run(stream_whole_pulls, gap_seconds=0)
