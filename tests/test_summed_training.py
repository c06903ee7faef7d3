"""Tests that training on more cells than fit in one task needs only a few Spark jobs and gives the same results."""

from itertools import product
from unittest.mock import patch

import numpy as np
import pytest

from lendspark.operators import boosting, model
from lendspark.plans.catalog import JOBS
from lendspark.workspace import configured
from tests.support import day, deliver, append_daily_bars, jobs_started, make_timestamp

TREE_SETTINGS = model.TreeSettings(trees=40)
LOW_CELL_LIMITS_CONF = {boosting.MAX_SCANNED_CELLS: 40, boosting.MAX_TASK_CELLS: 150}
# Maps each job to the argument that points it at a directory with no saved model, which forces training.
TRAINING_JOBS = {
    "bars_to_allocations": "output_dir",
    "score_rate_history": "model_dir",
    "train_rate_model": "model_dir",
    "next_day_rate_model": "model_dir",
    "forecast_and_allocate": "model_dir",
}


@pytest.fixture
def history(tmp_path):
    """Write synthetic rate history and daily bars, and return the data directory."""
    rng = np.random.default_rng(0)
    keys = list(product("ABCDEF", range(60)))
    deliver(
        tmp_path,
        "rate_history",
        [
            (ticker, day(offset), rng.uniform(), make_timestamp())
            for ticker, offset in keys
        ],
    )
    return append_daily_bars(
        tmp_path,
        [(ticker, offset, rng.uniform(50, 60), 10**7) for ticker, offset in keys],
    )


@pytest.mark.parametrize("name", TRAINING_JOBS)
def test_boosting_with_low_cell_limits_runs_few_spark_jobs_and_matches_default(
    spark, history, tmp_path, name
):
    boosting_jobs = []

    def boost_spy(*args):
        with jobs_started(spark) as spark_jobs:
            trees = boosting.boost(*args)
        boosting_jobs.extend(spark_jobs)
        return trees

    def run_job(subdir):
        result_df = JOBS[name](
            spark,
            history,
            settings=TREE_SETTINGS,
            **{TRAINING_JOBS[name]: str(tmp_path / subdir)}
        )
        return [value for row in sorted(result_df.collect()) for value in row]

    with configured(spark, LOW_CELL_LIMITS_CONF), patch.object(
        model, "boost", boost_spy
    ):
        actual = run_job("summed")
    assert 0 < len(boosting_jobs) < 10
    expected = [
        pytest.approx(value, abs=1e-12) if isinstance(value, float) else value
        for value in run_job("scanned")
    ]
    assert actual and actual == expected
