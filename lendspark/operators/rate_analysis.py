"""Statistics on recorded borrow rates: simple forecasts, proxy fit and the distribution across tickers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    covar_pop,
    desc,
    grouping,
    lag,
    least,
    regr_intercept,
    regr_slope,
    row_number,
    sqrt,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from lendspark.functions import metrics
from lendspark.functions.numeric import last_known
from lendspark.operators.calendar import Calendar
from lendspark.operators.features import rate_date_window
from lendspark.workspace import materialize

# Below this standard deviation a series is treated as constant and its correlation is null.
MIN_STDDEV = 1e-12
# Two regressors are treated as collinear when one explains all but this fraction of the other's variance.
COLLINEAR_TOLERANCE = 1e-12
MIN_REGRESSION_PAIRS = 3
TOP_TICKERS_PER_DATE = 10


def compute_naive_forecast_errors(features: DataFrame) -> DataFrame:
    """Compute error metrics for using the previous rate as the forecast, per ticker and overall."""
    errors = features.rollup("ticker").agg(
        when(grouping("ticker") == 1, "all").otherwise("ticker").alias("scope"),
        count("*").alias("scored_rows"),
        metrics.mse("borrow_rate", "rate_lag1").alias("mse"),
        metrics.rmse("borrow_rate", "rate_lag1").alias("rmse"),
        metrics.r2("borrow_rate", "rate_lag1").alias("r2"),
    )
    return errors.select("scope", "ticker", "scored_rows", "mse", "rmse", "r2").fillna(
        {"ticker": ""}
    )


def fit_ticker_regressions(rates: DataFrame) -> DataFrame:
    """Fit a least-squares regression of each rate on the previous one, per ticker, and forecast from the latest rate."""
    rate = col("borrow_rate")
    previous_rate = col("earlier")
    ticker_window = Window.partitionBy("ticker")
    lagged_rates = rates.withColumn(
        "earlier", when(rate.isNotNull(), lag(rate).over(rate_date_window()))
    )
    has_variance = F.min(previous_rate).over(ticker_window) < F.max(previous_rate).over(
        ticker_window
    )
    can_fit = has_variance & (
        count(previous_rate).over(ticker_window) >= MIN_REGRESSION_PAIRS
    )
    # Add the coefficients to every row so that residuals are summed directly, which stays exact for a perfect fit.
    fitted = lagged_rates.withColumns(
        {
            "intercept": when(
                can_fit, regr_intercept(rate, previous_rate).over(ticker_window)
            ),
            "slope": when(can_fit, regr_slope(rate, previous_rate).over(ticker_window)),
        }
    )
    return (
        fitted.groupBy("ticker")
        .agg(
            count(previous_rate).alias("pairs"),
            F.max("intercept").alias("intercept"),
            F.max("slope").alias("slope"),
            metrics.rmse(rate, col("intercept") + col("slope") * previous_rate).alias(
                "fit_rmse"
            ),
            F.max(when(rate.isNotNull(), col("rate_date"))).alias("last_date"),
            (F.max("intercept") + F.max("slope") * last_known(rate, "rate_date")).alias(
                "predicted_rate"
            ),
        )
        .filter(col("pairs") > 0)
    )


def join_indicators(rates: DataFrame, indicators: DataFrame) -> DataFrame:
    """Join recorded rates to indicators on ticker and date, keeping rows that have both a recorded and a proxy rate."""
    recorded_rates = rates.dropna(subset="borrow_rate").withColumnRenamed(
        "rate_date", "bar_date"
    )
    return indicators.dropna(subset="base_rate").join(
        recorded_rates.hint("merge"), ["ticker", "bar_date"]
    )


def compute_proxy_tracking(pairs: DataFrame) -> DataFrame:
    """Compute the bias, RMSE and correlation of the proxy against the recorded rate, per ticker."""
    proxy_stddev = stddev_pop("base_rate")
    rate_stddev = stddev_pop("borrow_rate")
    correlation = try_divide(
        covar_pop("base_rate", "borrow_rate"), proxy_stddev * rate_stddev
    )
    return pairs.groupBy("ticker").agg(
        count("*").alias("pairs"),
        avg(col("base_rate") - col("borrow_rate")).alias("mean_gap"),
        metrics.rmse("borrow_rate", "base_rate").alias("rmse"),
        when(least(proxy_stddev, rate_stddev) >= MIN_STDDEV, correlation).alias(
            "correlation"
        ),
    )


def fit_proxy_weights(pairs: DataFrame) -> DataFrame:
    """Regress the recorded rate on volatility and momentum, using central moments computed in a single pass."""
    volatility = "return_volatility"
    momentum = "price_momentum"
    rate = "borrow_rate"
    volatility_variance = metrics.variance(volatility)
    momentum_variance = metrics.variance(momentum)
    regressor_cov = covar_pop(volatility, momentum)
    volatility_rate_cov = covar_pop(volatility, rate)
    momentum_rate_cov = covar_pop(momentum, rate)

    determinant = (
        volatility_variance * momentum_variance - regressor_cov * regressor_cov
    )
    divisor = when(
        determinant > COLLINEAR_TOLERANCE * volatility_variance * momentum_variance,
        determinant,
    )
    volatility_weight = (
        volatility_rate_cov * momentum_variance - momentum_rate_cov * regressor_cov
    ) / divisor
    momentum_weight = (
        momentum_rate_cov * volatility_variance - volatility_rate_cov * regressor_cov
    ) / divisor
    residual_variance = (
        var_pop(rate)
        - volatility_weight * volatility_rate_cov
        - momentum_weight * momentum_rate_cov
    )
    residual_variance = when(residual_variance < 0, 0.0).otherwise(residual_variance)
    return pairs.agg(
        count("*").alias("observations"),
        (
            avg(rate)
            - volatility_weight * avg(volatility)
            - momentum_weight * avg(momentum)
        ).alias("intercept"),
        volatility_weight.alias("volatility_weight"),
        momentum_weight.alias("momentum_weight"),
        sqrt(residual_variance).alias("noise_sd"),
        (1 - try_divide(residual_variance, metrics.variance(rate))).alias("r2"),
    )


def compute_daily_distribution(rates: DataFrame) -> DataFrame:
    """Compute the number of tickers with a rate, the number with a positive rate, and approximate quantiles, per date."""
    return (
        rates.dropna(subset="borrow_rate")
        .groupBy("rate_date")
        .agg(
            count("*").alias("tickers"),
            count_if(col("borrow_rate") > 0).alias("positive_rates"),
            *metrics.quantiles(
                "borrow_rate", {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
            ),
        )
    )


def rank_daily_top_tickers(rates: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the tickers with the highest borrow rates on each date, with their rank on the previous date.

    Avoids a full sort of any date: Spark keeps each task's top rows before the shuffle, and the
    previous rank is computed by counting the rows ranked at or above the ticker. The broadcast sides hold at most
    ``TOP_TICKERS_PER_DATE`` rows per calendar date.
    """
    valid_rates = materialize(rates.dropna(subset="borrow_rate"))
    rank_window = Window.partitionBy("rate_date").orderBy(desc("borrow_rate"), "ticker")
    top_tickers = materialize(
        valid_rates.withColumn("rate_rank", row_number().over(rank_window))
        .filter(col("rate_rank") <= TOP_TICKERS_PER_DATE)
        .withColumn("previous_date", calendar.date(calendar.position("rate_date") - 1))
    )
    previous_rates = valid_rates.withColumnRenamed("rate_date", "previous_date")
    join_keys = ["ticker", "previous_date"]
    top_ticker_previous_rates = previous_rates.join(
        broadcast(top_tickers), join_keys, "left_semi"
    )
    peer_rates = previous_rates.withColumnsRenamed(
        {"ticker": "rival", "borrow_rate": "rival_rate"}
    )
    ranks_at_or_above = (col("rival_rate") > col("borrow_rate")) | (
        (col("rival_rate") == col("borrow_rate")) & (col("rival") <= col("ticker"))
    )
    peers_at_or_above = peer_rates.join(
        broadcast(top_ticker_previous_rates), "previous_date"
    ).filter(ranks_at_or_above)
    previous_ranks = peers_at_or_above.groupBy(*join_keys).agg(
        count("*").alias("previous_rank")
    )
    return top_tickers.join(previous_ranks, join_keys, "left").select(
        "rate_date",
        col("rate_rank").cast("long"),
        "ticker",
        "borrow_rate",
        "previous_rank",
    )
