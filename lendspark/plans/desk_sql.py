"""DuckDB SQL equivalents of the daily jobs and backtests that do not use a model."""

from lendspark.plans.books_sql import FILL_BY_RATE
from lendspark.plans.files_sql import MARKET_DATA_EXPORT
from lendspark.plans.inputs_sql import (
    CURRENT_RATES,
    DAILY_INDICATORS,
    LATEST_LIQUIDITY,
    NOISE,
    RATE_DATES,
    TRAILING_VOLUMES,
    WITH_INDICATORS,
)

STANDARD_LIMITS = "1000000 AS budget, least(200000, floor(0.05e0 * avg_daily_volume))::BIGINT AS cap_shares"

BASELINE_PREDICTIONS = f"""
WITH scorable AS (
    SELECT ticker, bar_date AS rate_date, base_rate AS predicted_rate FROM ({DAILY_INDICATORS})
    QUALIFY count(base_rate) OVER (PARTITION BY ticker ORDER BY bar_date ROWS 9 PRECEDING) = 10
)
SELECT * FROM scorable JOIN ({LATEST_LIQUIDITY}) USING (ticker) WHERE rate_date = (SELECT max(rate_date) FROM scorable)
"""

BASELINE_CANDIDATES = f"SELECT *, {STANDARD_LIMITS} FROM ({BASELINE_PREDICTIONS}) WHERE avg_daily_volume >= 0"

BASELINE_FORECAST_AND_ALLOCATE = f"""
SELECT ticker, rate_date, predicted_rate, avg_daily_volume, allocation_shares
FROM ({FILL_BY_RATE.format(candidates=BASELINE_CANDIDATES, book="rate_date")})
"""

DAILY_CANDIDATES = f"""
SELECT r.ticker, rate_date, borrow_rate AS predicted_rate, {STANDARD_LIMITS}
FROM ({CURRENT_RATES}) r ASOF JOIN ({TRAILING_VOLUMES}) v ON r.ticker = v.ticker AND rate_date >= bar_date
WHERE borrow_rate IS NOT NULL AND avg_daily_volume >= 0
"""

DAILY_ALLOCATIONS = FILL_BY_RATE.format(candidates=DAILY_CANDIDATES, book="rate_date")

ALLOCATION_BACKTEST = f"""
SELECT d.rate_date, count(*) FILTER (allocation_shares > 0) AS funded_tickers,
       coalesce(sum(allocation_shares), 0)::BIGINT AS shares_used,
       coalesce(sum(allocation_shares * predicted_rate), 0) AS expected_income,
       if(next_date IS NULL, NULL, coalesce(sum(allocation_shares * paid.borrow_rate), 0)) AS earned_income
FROM ({RATE_DATES}) d
LEFT JOIN ({DAILY_ALLOCATIONS}) a ON a.rate_date = d.rate_date
LEFT JOIN ({CURRENT_RATES}) paid ON paid.ticker = a.ticker AND paid.rate_date = next_date
GROUP BY d.rate_date, next_date
"""

REBALANCE_ORDERS = f"""
WITH loans AS (SELECT * FROM ({DAILY_ALLOCATIONS}) JOIN ({RATE_DATES}) USING (rate_date)),
carried AS (SELECT next_date AS rate_date, ticker, allocation_shares AS held FROM loans WHERE next_date IS NOT NULL)
SELECT rate_date, ticker, coalesce(held, 0) AS shares_before, coalesce(allocation_shares, 0) AS shares_after,
       shares_after - shares_before AS share_change
FROM loans FULL JOIN carried USING (rate_date, ticker) WHERE share_change <> 0
"""

REQUEST_WINDOW_SPEC = "PARTITION BY request_id, ticker ORDER BY bar_date"

# Rows scored and allocated for each fetch request, excluding model-dependent columns.
REQUEST_SNAPSHOTS = f"""
WITH scorable AS (
    SELECT request_id, ticker, bar_date AS rate_date, base_rate, 1 + row_number() OVER w AS line_no,
           avg(volume::DOUBLE) OVER (w ROWS 19 PRECEDING) AS avg_daily_volume
    FROM ({WITH_INDICATORS.format(closes=MARKET_DATA_EXPORT, series=REQUEST_WINDOW_SPEC)})
    WINDOW w AS ({REQUEST_WINDOW_SPEC}) QUALIFY count(base_rate) OVER (w ROWS 9 PRECEDING) = 10
)
SELECT request_id, ticker, rate_date, base_rate,
       base_rate + {NOISE.format(key="request_id, line_no, ticker")} AS borrow_rate, avg_daily_volume
FROM scorable QUALIFY rate_date = max(rate_date) OVER (PARTITION BY request_id) AND avg_daily_volume >= 0
"""
