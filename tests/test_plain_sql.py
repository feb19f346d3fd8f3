"""Test that each batch job with a reference SQL query returns the same rows as that query."""

import pytest

from tests.support import assert_matches_sql, get_physical_plan
from wickline.cli import get_market_jobs
from wickline.plain_sql import statement_names

DISALLOWED_OPERATORS = {
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
}
BATCH_JOBS = {
    name: job
    for name, job in get_market_jobs().items()
    if name in statement_names() and job.__module__.startswith("wickline.plans")
}


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_job_matches_reference_sql_on_dirty_data(
    spark, rough_market, name, written_plans
):
    result_df = BATCH_JOBS[name](spark, rough_market)
    assert assert_matches_sql(result_df, name, rough_market) > 0
    assert DISALLOWED_OPERATORS.isdisjoint(
        " ".join([*written_plans, get_physical_plan(result_df)]).split()
    )
