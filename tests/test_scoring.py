"""Tests that lookup-table scoring matches the MLlib pipeline's predictions."""

import math
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql.functions import lit

from lendspark.operators.features import FEATURES
from lendspark.operators.model import TrainingCells, TreeSettings
from lendspark.sources.models import load_model, save_model
from lendspark.sources.store import Store
from tests.test_boosting import make_noisy_df, predictions


@pytest.fixture(scope="module")
def cells(spark):
    return TrainingCells.of(make_noisy_df(spark, 2_000), "next_rate", 32)


@pytest.mark.parametrize("depth", [1, 3, 5])
def test_fitted_and_loaded_models_match_pipeline_without_tree_traversal(
    spark, cells, tmp_path, depth
):
    settings = TreeSettings(trees=60, learning_rate=0.3, max_depth=depth)
    rng = np.random.default_rng(1)
    model = cells.model(cells.grow(settings), settings)
    with Store(spark, str(tmp_path)).transaction() as store:
        save_model(store, model)
    boundary_values = [
        [*edges, *np.nextafter(edges, -math.inf), 0.0, -0.0]
        for edges in cells.binner.getSplitsArray()
    ]
    feature_matrix = np.column_stack(
        [rng.choice(choices, 3_000) for choices in boundary_values]
    )
    df = spark.createDataFrame(feature_matrix.tolist(), list(FEATURES))
    expected = predictions(model.pipeline, df)
    with patch.object(
        GBTRegressionModel,
        "transform",
        side_effect=AssertionError("walked every tree for every row"),
    ):
        fitted_predictions = predictions(model, df)
        loaded_predictions = predictions(load_model(store), df)
    assert (
        fitted_predictions == loaded_predictions == pytest.approx(expected, abs=1e-12)
    )


def test_null_or_nan_feature_raises(spark, cells):
    settings = TreeSettings(trees=1)
    model = cells.model(cells.grow(settings), settings)
    for missing_value in (None, math.nan):
        with pytest.raises(PythonException, match="null or NaN"):
            predictions(
                model,
                make_noisy_df(spark, 1)
                .coalesce(1)
                .withColumn("momentum", lit(missing_value).cast("double")),
            )
