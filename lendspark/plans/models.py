"""Jobs that train, apply, evaluate and explain the rate models. ``model_dir`` is the saved model's location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lendspark.functions import metrics
from lendspark.operators import explain, model_selection
from lendspark.operators.features import FEATURES, build_next_day_rows, part
from lendspark.operators.liquidity import with_latest_liquidity
from lendspark.operators.model import (
    PREDICTION,
    TreeSettings,
    regression_metrics,
    rank_predictions,
    score,
)
from lendspark.plans.inputs import (
    load_daily_market,
    load_latest_feature_rows,
    load_recorded_rates,
)
from lendspark.plans.training import NEXT_DAY, SAME_DAY, ModelSpec
from lendspark.publishing import report
from lendspark.sources.models import load_model, save_model
from lendspark.sources.store import Store


def train_rate_model(
    spark: SparkSession,
    data_dir: str,
    *,
    rates_path: str | None = None,
    model_dir: str | None = None,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Fit the same-day model on the first 80 percent of the feature rows, save it and score the rest.

    Overwrites any existing model. Returns the test rows with their overall ``rmse`` and ``r2``.
    These measure fit rather than forecasting skill, because the label leaks into the features.
    """
    _, test_predictions = ModelSpec(
        spark, data_dir, model_dir, settings, rates_path=rates_path
    ).train()
    return test_predictions.select(
        "ticker", "rate_date", "borrow_rate", PREDICTION, "rmse", "r2"
    )


def predict_latest(
    spark: SparkSession,
    data_dir: str,
    *,
    rates_path: str | None = None,
    market_path: str | None = None,
    model_dir: str | None = None,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Score the latest feature date with the saved model, add last close and average volume, and rank the results."""
    predictions = ModelSpec(
        spark, data_dir, model_dir, settings, rates_path=rates_path
    ).score_latest()
    return rank_predictions(
        with_latest_liquidity(
            predictions, *load_daily_market(spark, data_dir, market_path)
        )
    )


def score_rate_history(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Train and save the same-day model, then score the full history with both it and a reloaded copy."""
    spec = ModelSpec(spark, data_dir, model_dir, settings)
    dataset = spec.split_rows()
    model, _ = spec.train(dataset, keep_scores=False)
    reloaded_predictions = score(load_model(spec.store()), dataset).withColumnRenamed(
        PREDICTION, "reloaded_rate"
    )
    return score(model, reloaded_predictions).select(
        "ticker", "rate_date", "split", "borrow_rate", PREDICTION, "reloaded_rate"
    )


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Rank the saved model's features by permutation importance on the test set."""
    spec = ModelSpec(spark, data_dir, model_dir, settings)
    dataset = spec.split_rows()
    return explain.compute_permutation_importance(
        spec.load(dataset), part(dataset, "test"), SAME_DAY, settings.seed
    )


def prediction_attributions(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Decompose each ticker's latest predicted rate into a base value plus one Shapley value per feature.

    The base value is the prediction with every feature set to its training mean.
    """
    model = ModelSpec(spark, data_dir, model_dir, settings).load()
    baseline = model.train_means if model else dict.fromkeys(FEATURES, 0.0)
    # Differences of nearly equal scores are sensitive to rounding, so score these few rows with the saved pipeline itself.
    return explain.compute_shapley_contributions(
        model and model.pipeline, load_latest_feature_rows(spark, data_dir), baseline
    )


def next_day_rate_model(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Fit and save the next-day model, and evaluate it on later dates against naive and training-mean baselines."""
    model, test_predictions = ModelSpec(
        spark, data_dir, model_dir, settings, NEXT_DAY
    ).train()
    baseline_metrics = test_predictions.agg(
        metrics.rmse(NEXT_DAY, "borrow_rate").alias("naive_rmse"),
        metrics.rmse(NEXT_DAY, lit(model and model.train_means[NEXT_DAY])).alias(
            "mean_rmse"
        ),
    ).first()
    return test_predictions.select(
        *("ticker", "rate_date", "borrow_rate", "next_rate", PREDICTION),
        col("rmse").alias("model_rmse"),
        *(
            lit(rmse).cast("double").alias(name)
            for name, rmse in baseline_metrics.asDict().items()
        ),
    )


def walk_forward_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Retrain the next-day model on an expanding window and forecast each following period to track accuracy over time.

    Writes ``forecasts`` and reports RMSE and R2 per fold.
    """
    forecasts = model_selection.validate_walk_forward(
        build_next_day_rows(load_recorded_rates(spark, data_dir)), settings
    ).select(
        "ticker",
        "rate_date",
        "fold",
        "train_rows",
        "train_mean",
        "next_rate",
        PREDICTION,
    )
    with Store(spark, output_dir).transaction() as store:
        stored_forecasts = store.write("forecasts", forecasts)
        fold_metrics = stored_forecasts.groupBy("fold").agg(
            *regression_metrics(NEXT_DAY)
        )
        report(
            store,
            "fold_accuracy",
            [row.asDict() for row in sorted(fold_metrics.collect())],
        )
    return stored_forecasts


def rate_model_tuning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Grid search the next-day model's depth and tree count, validating on later dates, and save the best model.

    The grid combines depths 2, 3 and 5 with a sixth, a third and all of ``settings.trees``. Writes the
    errors to ``grid``, and the best model and its settings to ``model``.
    """
    dataset = ModelSpec(spark, data_dir, label=NEXT_DAY).split_rows()
    tree_counts = sorted({max(1, settings.trees // divisor) for divisor in (6, 3, 1)})
    grid_results, best_model = model_selection.tune_hyperparameters(
        part(dataset, "train"), part(dataset, "test"), settings, tree_counts=tree_counts
    )
    with Store(spark, output_dir).transaction() as store:
        save_model(store, best_model)
        return store.write("grid", grid_results)
