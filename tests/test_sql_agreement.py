"""Tests that every job with a reference SQL query matches the result of that query in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from blotter.catalog import jobs
from tests.support import STATEMENTS, assert_matches_sql

JOBS = jobs()


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Yield a future per selected case, run concurrently because one small job cannot saturate the cores."""

    def compare(name, data_dir):
        assert_matches_sql(JOBS[name](spark, data_dir), name, data_dir)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            compare, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql(comparisons, name, tables):
    comparisons[name, tables].result()
