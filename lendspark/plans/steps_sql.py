"""DuckDB SQL reference queries for the individual steps."""

from lendspark.plans.backtests_sql import SMA_BACKTEST
from lendspark.plans.books_sql import CAPPED_CANDIDATES
from lendspark.plans.desk_sql import (
    BASELINE_FORECAST_AND_ALLOCATE,
    BASELINE_PREDICTIONS,
)
from lendspark.plans.features_sql import (
    LATEST_FEATURE_SNAPSHOT,
    POSITIONAL_SPLIT,
    RATE_FEATURES,
    RATES_WITH_FEATURES,
)
from lendspark.plans.files_sql import MARKET_FILES_IMPORT, REQUESTED_BARS
from lendspark.plans.inputs_sql import (
    CURRENT_BARS,
    CURRENT_RATES,
    DAILY_INDICATORS,
    LATEST_LIQUIDITY,
    NOISE,
)
from lendspark.plans.scenarios_sql import PATH_SUMMARIES
from lendspark.plans.trades_sql import SIZED_PLANS

DAILY_NOISE = NOISE.format(key="ticker, bar_date")
HELD_OUT_ROWS = f"""
SELECT * FROM ({RATE_FEATURES}) JOIN ({POSITIONAL_SPLIT}) USING (ticker, rate_date) WHERE split = 'test'
"""

MARKET_SELECT = REQUESTED_BARS
FIELD_PROJECT = f"SELECT ticker, bar_date, close_price, volume FROM ({CURRENT_BARS})"
MARKET_TO_LONG = MARKET_FILES_IMPORT
LAST_N_DATES = (
    f"{FIELD_PROJECT} QUALIFY dense_rank() OVER (ORDER BY bar_date DESC) <= 20"
)
AVG_DAILY_VOLUME = (
    f"SELECT ticker, avg_daily_volume FROM ({LATEST_LIQUIDITY}) WHERE volume_days > 0"
)

PCT_RETURN = f"SELECT ticker, bar_date, daily_return FROM ({DAILY_INDICATORS})"
PRICE_MOMENTUM = f"SELECT ticker, bar_date, price_momentum FROM ({DAILY_INDICATORS})"
RETURN_VOLATILITY = (
    f"SELECT ticker, bar_date, return_volatility FROM ({DAILY_INDICATORS})"
)
RATE_NOISE = f"SELECT ticker, bar_date, {DAILY_NOISE} AS noise FROM ({CURRENT_BARS})"
BORROW_RATES = f"SELECT ticker, bar_date, base_rate + {DAILY_NOISE} AS borrow_rate FROM ({DAILY_INDICATORS})"
UNION_PANELS = f"SELECT *, 'recorded' AS feed FROM ({CURRENT_RATES}) UNION ALL SELECT *, 'proxy' FROM ({BORROW_RATES})"
SORT_PANEL = f"SELECT *, row_number() OVER (ORDER BY ticker, rate_date) AS row_no FROM ({CURRENT_RATES})"
CSV_SCAN = f"SELECT rate_date AS bar_date, ticker, borrow_rate FROM ({CURRENT_RATES})"

RATE_LAGS = f"SELECT ticker, rate_date, rate_lag1, rate_lag3, rate_lag5 FROM ({RATES_WITH_FEATURES})"
RATE_VOLATILITY = f"SELECT ticker, rate_date, rolling_vol FROM ({RATES_WITH_FEATURES})"
RATE_MOMENTUM = f"SELECT ticker, rate_date, momentum FROM ({RATES_WITH_FEATURES})"
DROP_INCOMPLETE = f"SELECT ticker, rate_date, borrow_rate FROM ({RATE_FEATURES})"
FEATURE_VECTOR = f"""
SELECT ticker, rate_date, borrow_rate,
       rate_lag1 AS slot_0, rate_lag3 AS slot_1, rate_lag5 AS slot_2, rolling_vol AS slot_3, momentum AS slot_4
FROM ({RATE_FEATURES})
"""
LATEST_DATE = f"SELECT max(rate_date) AS rate_date FROM ({RATE_FEATURES})"
LATEST_SNAPSHOT = (
    f"SELECT ticker, rate_date, borrow_rate FROM ({LATEST_FEATURE_SNAPSHOT})"
)
REGRESSION_RMSE = f"SELECT avg((borrow_rate - rate_lag1) ** 2) AS mse, sqrt(mse) AS rmse FROM ({HELD_OUT_ROWS})"
REGRESSION_R2 = f"""
SELECT 1 - avg((borrow_rate - rate_lag1) ** 2) / nullif(var_pop(borrow_rate), 0) AS r2 FROM ({HELD_OUT_ROWS})
"""

LAST_CLOSE_JOIN = (
    f"SELECT ticker, predicted_rate, last_close FROM ({BASELINE_PREDICTIONS})"
)
LIQUIDITY_JOIN = (
    f"SELECT ticker, predicted_rate, avg_daily_volume FROM ({BASELINE_PREDICTIONS})"
)
RANK_PREDICTIONS = f"""
SELECT ticker, predicted_rate, row_number() OVER (ORDER BY predicted_rate DESC, ticker) AS rate_rank
FROM ({BASELINE_PREDICTIONS})
"""
RANK_ALLOCATIONS = f"""
SELECT ticker, allocation_shares, row_number() OVER (ORDER BY allocation_shares DESC, ticker) AS allocation_rank
FROM ({BASELINE_FORECAST_AND_ALLOCATE})
"""
CONCENTRATION_CAP = (
    f"SELECT book_id, ticker, concentration_cap FROM ({CAPPED_CANDIDATES})"
)
LIQUIDITY_CAP = (
    f"SELECT book_id, ticker, liquidity_cap, cap_shares FROM ({CAPPED_CANDIDATES})"
)
CSV_SINK = f"SELECT ticker, predicted_rate, allocation_shares FROM ({BASELINE_FORECAST_AND_ALLOCATE})"

POSITION_SIZE = f"SELECT trade_id, position_size FROM ({SIZED_PLANS})"
RISK_REWARD = f"SELECT trade_id, risk_reward FROM ({SIZED_PLANS})"
TRADE_COST = f"SELECT trade_id, trade_shares, total_cost FROM ({SIZED_PLANS})"
EXPECTED_TERMINAL_VALUE = f"SELECT account_id, avg(final_value) AS expected_value FROM ({PATH_SUMMARIES}) GROUP BY ALL"

SMA_SIGNAL = (
    f"SELECT ticker, bar_date, sma_short, sma_long, long_signal FROM ({SMA_BACKTEST})"
)
STRATEGY_RETURN = f"SELECT ticker, bar_date, strategy_return FROM ({SMA_BACKTEST})"
CUMULATIVE_RETURN = f"SELECT ticker, bar_date, growth FROM ({SMA_BACKTEST})"
