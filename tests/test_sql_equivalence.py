"""Tests that jobs match their reference SQL, and that jobs without reference SQL handle empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lendspark.plans.catalog import JOBS
from lendspark.workspace import configured
from tests.support import LARGE_DATA_CONF, assert_matches_sql, get_reference_sql

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]
SESSION_SETTINGS = {
    "small_data": {},
    "awkward_data": {**LARGE_DATA_CONF, "spark.sql.session.timeZone": "Asia/Kathmandu"},
    "empty_data": {},
}


@pytest.fixture(scope="class", params=SESSION_SETTINGS)
def comparisons(request, spark):
    """Yield a future for each selected comparison on one dataset, run concurrently as each leaves Spark mostly idle."""
    data_dir = request.getfixturevalue(request.param)
    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    }

    def compare_with_sql(name):
        assert_matches_sql(
            JOBS[name](spark, data_dir), data_dir, get_reference_sql(JOBS[name])
        )

    with configured(spark, SESSION_SETTINGS[request.param]), ThreadPoolExecutor(
        6
    ) as pool:
        yield {
            name: pool.submit(compare_with_sql, name)
            for name in JOBS_WITH_SQL
            if name in selected_jobs
        }
        pool.shutdown(cancel_futures=True)


class TestAgainstSql:
    @pytest.mark.parametrize("name", JOBS_WITH_SQL)
    def test_job_matches_reference_sql(self, comparisons, name):
        comparisons[name].result()


@pytest.mark.parametrize("name", [name for name in JOBS if name not in JOBS_WITH_SQL])
def test_job_without_sql_returns_no_rows_for_empty_input(spark, empty_data, name):
    assert JOBS[name](spark, empty_data).collect() == []
