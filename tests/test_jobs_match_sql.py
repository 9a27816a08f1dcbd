"""Tests that every job with an exact result returns the same rows as its reference SQL.

Each job runs on the sample tables, and on very dirty tables in a session that forces the join
strategies meant for large data. Query planning dominates small jobs, so several run concurrently.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql
from tillbook import jobs

CONCURRENT_JOBS = 6


@pytest.fixture(scope="module")
def comparisons(request, spark, harsh_spark, sample_data, dirty_folder):
    scenarios = {
        "sample": (spark, sample_data / "sf0.001"),
        "dirty": (harsh_spark, dirty_folder),
    }

    def compare_with_sql(job, tables):
        session, data_dir = scenarios[tables]
        assert_matches_sql(job(session, str(data_dir)), job, data_dir)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(CONCURRENT_JOBS)
    yield {
        (case["job"], case["tables"]): pool.submit(compare_with_sql, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "dirty"])
@pytest.mark.parametrize("job", jobs.LOADERS + jobs.STREAMS + jobs.REPORTS)
def test_job_matches_reference_sql(comparisons, job, tables):
    comparisons[job, tables].result()
