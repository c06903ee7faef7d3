"""Tests that training on cells spread over many tasks does not need a Spark job for each level of each tree."""

from itertools import product
from unittest.mock import patch

import numpy as np
import pytest

from lendspark.operators import boosting, model
from lendspark.plans.catalog import JOBS
from lendspark.workspace import configured
from tests.support import day, deliver, append_daily_bars, jobs_started, make_timestamp

TREE_SETTINGS = model.TreeSettings(trees=12)
TRAINING_JOBS = [
    "bars_to_allocations",
    "score_rate_history",
    "train_rate_model",
    "next_day_rate_model",
    "forecast_and_allocate",
]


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
def test_boosting_runs_fewer_than_two_spark_jobs_per_tree(spark, history, name):
    boosting_jobs = []

    def boost_spy(*args):
        with jobs_started(spark) as spark_jobs:
            trees = boosting.boost(*args)
        boosting_jobs.extend(spark_jobs)
        return trees

    with configured(spark, {boosting.MAX_TASK_CELLS: 150}), patch.object(
        model, "boost", boost_spy
    ):
        assert JOBS[name](spark, history, settings=TREE_SETTINGS).collect()
    assert TREE_SETTINGS.trees < len(boosting_jobs) < 2 * TREE_SETTINGS.trees
