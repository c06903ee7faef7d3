"""Feature engineering jobs and baseline forecasts for benchmarking models."""

from pyspark.sql import DataFrame, SparkSession

from lendspark.operators import drift, features, rate_analysis
from lendspark.plans.inputs import load_latest_feature_rows, load_recorded_rates


def rate_features(
    spark: SparkSession, data_dir: str, *, rates_path: str | None = None
) -> DataFrame:
    """Compute the five lag and rolling features for every ticker and date with enough history."""
    return features.build_feature_rows(load_recorded_rates(spark, data_dir, rates_path))


def latest_feature_snapshot(
    spark: SparkSession, data_dir: str, *, rates_path: str | None = None
) -> DataFrame:
    """Return the feature rows for the latest date with features, for use as scoring input."""
    return load_latest_feature_rows(spark, data_dir, rates_path)


def positional_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the feature rows by ticker and date, and assign the first 80% to the training set."""
    keys_df = rate_features(spark, data_dir).select("ticker", "rate_date")
    return features.split_by_position(keys_df, numbered=True).select(
        "ticker", "rate_date", "row_no", "split"
    )


def next_day_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the feature rows with the next rate and split them by date to prevent target leakage."""
    return features.split_by_date(
        features.build_next_day_rows(load_recorded_rates(spark, data_dir))
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily feature drift against the next-day model's training set to help decide when to retrain.

    ``drift`` is the Kolmogorov-Smirnov distance to within 0.002: 0 for identical distributions, 1 for disjoint ones.
    """
    baseline_df = features.part(next_day_training_set(spark, data_dir), "train")
    return drift.compute_daily_drift(rate_features(spark, data_dir), baseline_df)


def naive_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the naive forecast (the next rate equals the current rate), overall and per ticker."""
    return rate_analysis.compute_naive_forecast_errors(rate_features(spark, data_dir))


def per_ticker_rate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a next-day linear regression per ticker. A slope further below 1 indicates faster mean reversion."""
    return rate_analysis.fit_ticker_regressions(load_recorded_rates(spark, data_dir))
