"""Walk-forward validation and hyperparameter tuning for the next-day model."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from lendspark.functions import metrics
from lendspark.operators.boosting import Tree
from lendspark.operators.calendar import Calendar
from lendspark.operators.model import (
    RateModel,
    TrainingCells,
    TreeSettings,
    fit,
    score,
    run_concurrently,
)
from lendspark.workspace import materialize

LABEL = "next_rate"
GRID_SCHEMA = (
    "max_depth int, trees int, train_rows bigint, test_rows bigint, "
    "mean_rmse double, train_rmse double, test_rmse double, is_best boolean"
)


class Trial(NamedTuple):
    """Metrics for one hyperparameter combination. Sorts best first: by test RMSE, then tree count, then depth."""

    test_rmse: float
    trees: int
    max_depth: int
    train_rmse: float


def validate_walk_forward(
    df: DataFrame, settings: TreeSettings = TreeSettings(), num_periods: int = 4
) -> DataFrame:
    """Split the dates into equal periods and score each one after the first with a model trained on earlier data.

    To avoid leakage, a row is used for training only if its label date also precedes the period. Returns the
    scored rows with their ``fold`` and that fold's ``train_rows`` and ``train_mean``.
    """
    df = materialize(df)
    calendar = Calendar.of(df, "rate_date")

    def forecast_fold(fold: int) -> DataFrame:
        test_period = Calendar(
            tuple(
                day
                for index, day in enumerate(calendar.days)
                if num_periods * index // len(calendar) == fold
            )
        )
        model = fit(df.filter(col("next_date") < test_period.date(1)), LABEL, settings)
        return score(model, df.filter(test_period.includes("rate_date"))).withColumns(
            {
                "fold": lit(fold),
                "train_rows": lit(model and model.train_rows).cast("long"),
                "train_mean": lit(model and model.train_means[LABEL]).cast("double"),
            }
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(df.sparkSession, forecast_fold, range(1, num_periods)),
    )


def tune_hyperparameters(
    train_df: DataFrame,
    test_df: DataFrame,
    settings: TreeSettings = TreeSettings(),
    depths: Sequence[int] = (2, 3, 5),
    tree_counts: Sequence[int] = (50, 100, 300),
) -> tuple[DataFrame, RateModel | None]:
    """Run a grid search over tree depth and tree count. Returns the results grid and the best model.

    A smaller ensemble is a prefix of a larger one, so one fit per depth covers every tree count.
    The data is binned once and reused for all depths.
    """
    spark = train_df.sparkSession
    if train_df.isEmpty() or test_df.isEmpty():
        return spark.createDataFrame([], GRID_SCHEMA), None

    training_cells = TrainingCells.of(train_df, LABEL, settings.bins)
    eval_sets = training_cells.cells, training_cells.cells_of(test_df)

    def evaluate_depth(depth: int) -> dict[Trial, list[Tree]]:
        ensemble = training_cells.grow(
            replace(settings, max_depth=depth, trees=max(tree_counts))
        )
        train_rmse, test_rmse = (
            training_cells.rmse_by_tree_count(ensemble, cells) for cells in eval_sets
        )
        return {
            Trial(
                test_rmse[num_trees], num_trees, depth, train_rmse[num_trees]
            ): ensemble
            for num_trees in tree_counts
        }

    trials = reduce(or_, run_concurrently(spark, evaluate_depth, depths))
    best_trial = min(trials)
    model = training_cells.model(
        trials[best_trial],
        replace(settings, max_depth=best_trial.max_depth, trees=best_trial.trees),
    )

    test_count, mean_baseline_rmse = test_df.agg(
        count("*"), metrics.rmse(LABEL, lit(model.train_means[LABEL]))
    ).first()
    common_fields = {
        "train_rows": model.train_rows,
        "test_rows": test_count,
        "mean_rmse": mean_baseline_rmse,
    }
    grid = [
        {**trial._asdict(), **common_fields, "is_best": trial == best_trial}
        for trial in trials
    ]
    return spark.createDataFrame(grid, GRID_SCHEMA), model
