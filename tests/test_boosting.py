"""Tests that boosting matches MLlib's trees using far fewer Spark jobs, in both single-task and distributed mode."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql.functions import col

from lendspark.operators.boosting import MAX_TASK_CELLS, TREES_PER_CHECKPOINT
from lendspark.operators.features import FEATURES
from lendspark.operators.model import BINS, TreeSettings, fit
from lendspark.workspace import configured
from tests.support import jobs_started


def make_noisy_df(spark, num_rows, seed=0):
    rng = np.random.default_rng(seed)
    values = rng.normal(size=(num_rows, len(FEATURES)))
    values[:, 1] = values[:, 1].round()
    labels = (
        values[:, 0] * values[:, 1]
        + np.sin(values[:, 2])
        + values[:, 4]
        + rng.normal(size=num_rows) / 4
    )
    return spark.createDataFrame(
        np.column_stack([values, labels]).tolist(), [*FEATURES, "next_rate"]
    )


def predictions(model, df):
    return [row.predicted_rate for row in model.transform(df).collect()]


@pytest.mark.parametrize("task_cells", [1_000_000, 500])
def test_predictions_match_mllib_gbt(spark, task_cells):
    df = make_noisy_df(spark, 3_000)
    with configured(spark, {MAX_TASK_CELLS: task_cells}):
        model = fit(df, "next_rate", TreeSettings(trees=7, learning_rate=0.4))
    binned_df = PipelineModel(model.pipeline.stages[:1]).transform(df)
    ordinal_df = binned_df.select(
        "next_rate", *(col(name).alias(name, metadata={}) for name in BINS)
    )
    features_df = VectorAssembler(inputCols=BINS, outputCol="features").transform(
        ordinal_df
    )
    gbt = GBTRegressor(
        labelCol="next_rate",
        predictionCol="predicted_rate",
        maxIter=7,
        stepSize=0.2,
        maxDepth=3,
    )
    assert predictions(model, df) == pytest.approx(
        predictions(gbt.fit(features_df), features_df), abs=1e-6
    )


def test_job_count_does_not_scale_with_tree_count_on_small_input(spark):
    df, job_counts = make_noisy_df(spark, 500), []
    for num_trees in (1, 300):
        with jobs_started(spark) as job_ids:
            fit(df, "next_rate", TreeSettings(trees=num_trees))
        job_counts.append(len(job_ids))
    assert 0 < job_counts[1] <= job_counts[0] + 2


def test_distributed_fit_matches_single_task_fit_after_checkpoint(spark):
    df = make_noisy_df(spark, 9)
    settings = TreeSettings(trees=TREES_PER_CHECKPOINT + 2, max_depth=1)
    with configured(spark, {MAX_TASK_CELLS: 2}):
        distributed_model = fit(df, "next_rate", settings)
    assert predictions(distributed_model, df) == pytest.approx(
        predictions(fit(df, "next_rate", settings), df), abs=1e-12
    )
