"""Jobs that backtest the moving-average crossover."""

from pyspark.sql import DataFrame, SparkSession

from lendspark.operators import crossover
from lendspark.operators.calendar import forward_fill_closes
from lendspark.operators.proxy_rates import build_live_series
from lendspark.plans.inputs import load_daily_market
from lendspark.sources.tables import read_table


def sma_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the 5/20 crossover on each ticker's daily closes, reporting signal, strategy return and cumulative growth."""
    return crossover.run_daily_backtest(
        forward_fill_closes(*load_daily_market(spark, data_dir))
    )


def sma_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare crossover window lengths per ticker by final growth, entries and drawdown."""
    return crossover.sweep_windows(
        forward_fill_closes(*load_daily_market(spark, data_dir))
    )


def intraday_sma_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the 5/20 crossover on intraday bars, compounding across days, and report results per ticker and day."""
    return crossover.run_live_backtest(
        build_live_series(read_table(spark, data_dir, "intraday_bars"))
    )
