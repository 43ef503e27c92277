"""Every job with a reference SQL query must match it exactly on both realistic and edge-case data."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from rostersync.plans import catalog, sql
from tests.support import (
    assert_matches_sql,
    get_dataset_dir,
    get_physical_plan,
    capture_writes,
)

JOBS_WITH_SQL = [name for name in catalog.JOBS if name in sql.names()]
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir):
    """Start the selected comparisons concurrently up front, since a single small job leaves most cores idle."""
    input_dirs = {"realistic": get_dataset_dir("sf0.01"), "awkward": awkward_dir}

    def compare_with_sql(job, tables):
        with capture_writes() as written_tables:
            result_df = catalog.JOBS[job](spark, input_dirs[tables])
        assert_matches_sql(result_df, input_dirs[tables], sql.load_statement(job))
        return "\n".join(
            [get_physical_plan(result_df), *(table.plan for table in written_tables)]
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["job"], case["tables"]): pool.submit(compare_with_sql, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["realistic", "awkward"])
@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, job, tables):
    plans = comparisons[job, tables].result()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plans]
