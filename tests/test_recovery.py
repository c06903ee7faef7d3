"""Tests that results are unchanged when Spark recomputes lost shuffle output."""

import pytest

from lendspark.plans.catalog import JOBS
from tests.support import assert_matches_sql, get_reference_sql


def lose_shuffle_output(spark):
    """Simulate executor loss by unregistering its shuffle output. A local session has only one executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize("name", ["intraday_borrow_rates", "allocation_limits"])
def test_group_splitting_salting_and_noise_are_deterministic_on_recomputation(
    spark, awkward_data, as_if_huge, name
):
    result_df = JOBS[name](spark, awkward_data)
    result_df.toArrow()
    lose_shuffle_output(spark)
    assert_matches_sql(result_df, awkward_data, get_reference_sql(JOBS[name]))
