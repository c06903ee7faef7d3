"""Tests that hyperparameter tuning reuses work shared between trials."""

from unittest.mock import patch

import pytest
from pyspark.sql.functions import col

from lendspark.operators import model
from lendspark.operators.model_selection import tune_hyperparameters
from tests.test_boosting import make_noisy_df


def test_tuning_bins_once_and_does_not_retrain_best_model_with_fewer_trees(spark):
    train_df = make_noisy_df(spark, 600)
    test_df = make_noisy_df(spark, 300, seed=1).withColumn(
        "next_rate", -col("next_rate")
    )
    with (
        patch.object(model, "quantiles", wraps=model.quantiles) as quantiles_spy,
        patch.object(model, "boost", wraps=model.boost) as boost_spy,
    ):
        grid_df, best_model = tune_hyperparameters(
            train_df,
            test_df,
            model.TreeSettings(bins=4),
            depths=(2, 3),
            tree_counts=(2, 20),
        )
    assert (
        quantiles_spy.call_count,
        boost_spy.call_count,
        best_model.pipeline.stages[-1].getNumTrees,
    ) == (1, 2, 2)
    best_trial = grid_df.filter("is_best").first()
    expected_rmse = [best_model.rmse_by_tree_count(df)[2] for df in (train_df, test_df)]
    assert [best_trial.train_rmse, best_trial.test_rmse] == pytest.approx(
        expected_rmse, rel=1e-12
    )
