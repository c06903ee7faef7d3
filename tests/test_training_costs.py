"""Tests that training the default model on a short history does not run a Spark job per tree."""

import pytest

from lendspark.operators.model import TreeSettings
from lendspark.plans.catalog import JOBS
from tests.support import jobs_started

# Maps each job to the argument that points it at a directory with no saved model, which forces training.
TRAINING_JOBS = {
    "feature_importance": "model_dir",
    "walk_forward_validation": "output_dir",
    "forecast_and_allocate_books": "model_dir",
    "prediction_attributions": "model_dir",
    "stream_allocations": "model_dir",
    "model_roundtrip": "model_dir",
    "bars_to_allocations": "output_dir",
    "score_rate_history": "model_dir",
    "train_rate_model": "model_dir",
    "next_day_rate_model": "model_dir",
    "forecast_and_allocate": "model_dir",
}


@pytest.mark.parametrize("name", TRAINING_JOBS)
def test_training_runs_fewer_spark_jobs_than_trees(spark, small_data, tmp_path, name):
    with jobs_started(spark) as spark_jobs:
        assert JOBS[name](
            spark, small_data, **{TRAINING_JOBS[name]: str(tmp_path)}
        ).collect()
    assert 0 < len(spark_jobs) < TreeSettings().trees
