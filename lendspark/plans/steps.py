"""Individual steps of the larger jobs, each run over the full tables, for debugging and tracing data lineage.

Steps that need a forecast use the baseline forecast, so their results can be verified exactly.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sqrt

from lendspark.functions import metrics
from lendspark.functions.limits import Limits
from lendspark.functions.proxy import DeterministicNoise
from lendspark.operators import allocation, features, liquidity, model, proxy_rates
from lendspark.operators.versions import get_current_daily_bars
from lendspark.plans.backtests import sma_backtest
from lendspark.plans.features import latest_feature_snapshot, rate_features
from lendspark.plans.inputs import (
    load_baseline_predictions,
    load_daily_market,
    load_recorded_rates,
    load_requests_and_bars,
    load_valid_candidates,
)
from lendspark.plans.rates import price_indicators
from lendspark.plans.scenarios import scenario_outlook
from lendspark.plans.trades import trade_risk_sheet
from lendspark.plans.training import ModelSpec
from lendspark.publishing import publish_allocations
from lendspark.sources import market_csv, rate_csv
from lendspark.sources.csv_lines import CsvFiles
from lendspark.sources.models import load_model, save_model
from lendspark.sources.store import Store
from lendspark.sources.tables import read_table


def market_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the bars that match each fetch request's tickers and trailing period."""
    _, bars = load_requests_and_bars(spark, data_dir)
    return bars.drop("width", "slot")


def field_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the close price and volume of the current daily bars."""
    bars = get_current_daily_bars(read_table(spark, data_dir, "daily_bars"))
    return bars.select("ticker", "bar_date", "close_price", "volume")


def market_to_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each fetch request's bars into wide-format CSV lines: one line per date, two columns per ticker."""
    return market_csv.format_market_lines(*load_requests_and_bars(spark, data_dir))


def market_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the ticker columns of every archived market file into rows."""
    return market_csv.market_rows(
        CsvFiles.from_archive(read_table(spark, data_dir, "market_files"))
    )


def last_n_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars for the last 20 market dates, the window used to measure liquidity."""
    recent_bars = liquidity.filter_last_dates(
        *load_daily_market(spark, data_dir), liquidity.VOLUME_WINDOW_DATES
    )
    return recent_bars.select("ticker", "bar_date", "close_price", "volume")


def avg_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's average volume over the last 20 market dates, omitting tickers with no volume data."""
    return (
        liquidity.compute_latest_liquidity(*load_daily_market(spark, data_dir))
        .select("ticker", "avg_daily_volume")
        .dropna()
    )


def pct_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's daily return."""
    return price_indicators(spark, data_dir).select(
        "ticker", "bar_date", "daily_return"
    )


def price_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's return over five market dates."""
    return price_indicators(spark, data_dir).select(
        "ticker", "bar_date", "price_momentum"
    )


def return_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling standard deviation of each ticker's last ten returns."""
    return price_indicators(spark, data_dir).select(
        "ticker", "bar_date", "return_volatility"
    )


def rate_noise(
    spark: SparkSession,
    data_dir: str,
    *,
    noise: DeterministicNoise = DeterministicNoise(),
) -> DataFrame:
    """Return the noise added to the proxy rate for each bar."""
    return field_project(spark, data_dir).select(
        "ticker", "bar_date", noise.draw("ticker", "bar_date").alias("noise")
    )


def borrow_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    noise: DeterministicNoise = DeterministicNoise(),
) -> DataFrame:
    """Compute the proxy borrow rate, including noise, over the full daily history."""
    noisy_rate = col("base_rate") + noise.draw("ticker", "bar_date")
    rates = proxy_rates.compute_daily_indicators(*load_daily_market(spark, data_dir))
    return rates.select("ticker", "bar_date", noisy_rate.alias("borrow_rate"))


def union_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the recorded and proxy rates by column name, without deduplicating overlapping rows."""
    proxy_df = (
        borrow_rates(spark, data_dir)
        .withColumnRenamed("bar_date", "rate_date")
        .withColumn("feed", lit("proxy"))
    )
    return (
        load_recorded_rates(spark, data_dir)
        .withColumn("feed", lit("recorded"))
        .unionByName(proxy_df)
    )


def sort_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to the recorded rates, ordered by ticker and date."""
    return features.number_by_ticker_and_date(load_recorded_rates(spark, data_dir))


def csv_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the recorded rates to the long-format ``rates_csv`` and read it back with an explicit schema."""
    rates = sort_panel(spark, data_dir).withColumnRenamed("rate_date", "bar_date")
    with Store(spark, output_dir).transaction() as store:
        csv_dir = store.write_files(
            "rates_csv", lambda path: rate_csv.write_rates_csv(rates, path)
        )
    return rate_csv.read_rates_csv(spark, csv_dir, line_breaks_in_cells=True)


def rate_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 1-, 3- and 5-row lags of each recorded rate."""
    features_df = features.with_features(load_recorded_rates(spark, data_dir))
    return features_df.select(
        "ticker", "rate_date", "rate_lag1", "rate_lag3", "rate_lag5"
    )


def rate_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling standard deviation of each ticker's last ten recorded rates."""
    return features.with_features(load_recorded_rates(spark, data_dir)).select(
        "ticker", "rate_date", "rolling_vol"
    )


def rate_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each recorded rate's change over five rows."""
    return features.with_features(load_recorded_rates(spark, data_dir)).select(
        "ticker", "rate_date", "momentum"
    )


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recorded rates that remain after dropping rows with missing features."""
    return rate_features(spark, data_dir).drop(*features.FEATURES)


def feature_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the features into an MLlib vector in model input order, and return one column per element."""
    assembler = VectorAssembler(inputCols=features.FEATURES, outputCol=model.VECTOR)
    feature_array = vector_to_array(col(model.VECTOR))
    slot_columns = [
        feature_array[i].alias(f"slot_{i}") for i in range(len(features.FEATURES))
    ]
    return assembler.transform(rate_features(spark, data_dir)).select(
        "ticker", "rate_date", "borrow_rate", *slot_columns
    )


def latest_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the latest date that has complete features."""
    return latest_feature_snapshot(spark, data_dir).agg(
        F.max("rate_date").alias("rate_date")
    )


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickers to score, with their recorded rate on the latest feature date."""
    return latest_feature_snapshot(spark, data_dir).drop(*features.FEATURES)


def regression_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MSE and RMSE of the naive previous-rate forecast on the test split."""
    mse = metrics.mse("borrow_rate", "rate_lag1")
    return _load_test_split(spark, data_dir).agg(
        mse.alias("mse"), sqrt(mse).alias("rmse")
    )


def regression_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the R2 of the naive previous-rate forecast on the test split."""
    return _load_test_split(spark, data_dir).agg(
        metrics.r2("borrow_rate", "rate_lag1").alias("r2")
    )


def model_roundtrip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    settings: model.TreeSettings = model.TreeSettings(),
) -> DataFrame:
    """Copy the saved same-day model to ``output_dir`` and score the latest features with the original and the copy."""
    original_model = ModelSpec(spark, data_dir, model_dir, settings).load()
    with Store(spark, output_dir).transaction() as store:
        save_model(store, original_model)
    reloaded_predictions = model.score(
        load_model(store), latest_feature_snapshot(spark, data_dir)
    )
    return model.score(
        original_model,
        reloaded_predictions.withColumnRenamed(model.PREDICTION, "reloaded_rate"),
    ).drop(*features.FEATURES)


def last_close_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each forecast to its ticker's close price on the last market date."""
    return load_baseline_predictions(spark, data_dir).select(
        "ticker", "predicted_rate", "last_close"
    )


def liquidity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each forecast to its ticker's average daily volume."""
    return load_baseline_predictions(spark, data_dir).select(
        "ticker", "predicted_rate", "avg_daily_volume"
    )


def rank_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the forecasts, highest rate first."""
    return model.rank_predictions(
        load_baseline_predictions(spark, data_dir).select("ticker", "predicted_rate")
    )


def rank_allocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the default book's allocations, largest first."""
    candidates = liquidity_join(spark, data_dir).filter(allocation.has_usable_volume())
    allocations = allocation.allocate(candidates, ranked=True)
    return allocations.select("ticker", "allocation_shares", "allocation_rank")


def concentration_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's concentration cap, the maximum it can be allocated from its book's inventory."""
    candidates, _ = load_valid_candidates(spark, data_dir)
    return allocation.with_caps(candidates).select(
        "book_id", "ticker", "concentration_cap"
    )


def liquidity_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's volume-based liquidity cap, and the lower of its liquidity and concentration caps."""
    candidates, _ = load_valid_candidates(spark, data_dir)
    return allocation.with_caps(candidates).select(
        "book_id", "ticker", "liquidity_cap", "cap_shares"
    )


def csv_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the baseline allocations to CSV and read them back."""
    with Store(spark, output_dir).transaction() as store:
        publish_allocations(store, load_baseline_predictions(spark, data_dir), Limits())
    return rate_csv.read_allocations_csv(spark, store.path("allocations_csv"))


def position_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recommended position size for each planned trade."""
    return trade_risk_sheet(spark, data_dir).select("trade_id", "position_size")


def risk_reward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each planned trade's reward-to-risk ratio."""
    return trade_risk_sheet(spark, data_dir).select("trade_id", "risk_reward")


def trade_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each planned trade's total cost, including fees."""
    return trade_risk_sheet(spark, data_dir).select(
        "trade_id", "trade_shares", "total_cost"
    )


def expected_terminal_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean terminal value for each account that has scenario paths."""
    return (
        scenario_outlook(spark, data_dir)
        .filter(col("paths") > 0)
        .select("account_id", "expected_value")
    )


def sma_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's short and long moving averages and the crossover signal."""
    return sma_backtest(spark, data_dir).select(
        "ticker", "bar_date", "sma_short", "sma_long", "long_signal"
    )


def strategy_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily return from trading on the previous market date's signal."""
    return sma_backtest(spark, data_dir).select("ticker", "bar_date", "strategy_return")


def cumulative_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative growth of one unit invested in the crossover strategy."""
    return sma_backtest(spark, data_dir).select("ticker", "bar_date", "growth")


def _load_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    features_df = rate_features(spark, data_dir).select(
        "ticker", "rate_date", "borrow_rate", "rate_lag1"
    )
    return features.split_by_position(features_df).filter(col("split") == "test")
