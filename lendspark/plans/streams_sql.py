"""DuckDB SQL reference queries for the final results of the streaming jobs."""

from lendspark.plans.books_sql import BOOK_ALLOCATIONS
from lendspark.plans.desk_sql import BASELINE_FORECAST_AND_ALLOCATE
from lendspark.plans.features_sql import RATE_FEATURES
from lendspark.plans.files_sql import MARKET_FILE_ROWS
from lendspark.plans.inputs_sql import CURRENT_LIVE_BARS
from lendspark.plans.rates_sql import LIVE_INDICATORS
from lendspark.plans.trades_sql import SIZED_PLANS

STREAM_BASELINE_ALLOCATIONS = BASELINE_FORECAST_AND_ALLOCATE

STREAM_RATE_FEATURES = RATE_FEATURES

STREAM_BOOK_ALLOCATIONS = f"""
SELECT book_id, ticker, submitted_at, predicted_rate, allocation_shares FROM ({BOOK_ALLOCATIONS})
"""

STREAM_DAILY_BARS = f"""
SELECT ticker, bar_date, arg_max(close_price, bar_ts) AS close_price, sum(volume)::BIGINT AS volume,
       count(*) AS bars, max(bar_ts) AS last_ts
FROM ({CURRENT_LIVE_BARS}) GROUP BY ALL
"""

STREAM_LIVE_RATES = f"""
SELECT ticker, bar_ts AS last_ts, close_price AS last_close, base_rate
FROM ({LIVE_INDICATORS}) QUALIFY bar_ts = max(bar_ts) OVER (PARTITION BY ticker)
"""

STREAM_MARKET_FILES = f"""
SELECT ticker, bar_date, close_price, volume, file_id
FROM ({MARKET_FILE_ROWS}) WHERE close_price IS NOT NULL OR volume IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker, bar_date ORDER BY written_at DESC, file_id DESC, line_no DESC) = 1
"""

STREAM_TRADE_RISK = f"""
SELECT account_id, plan_date, count(*) AS trades, count(*) FILTER (risk_pct > 2) AS over_two_pct,
       coalesce(sum(trade_shares * unit_risk), 0) AS money_at_risk
FROM ({SIZED_PLANS}) WHERE account_id IS NOT NULL AND plan_date IS NOT NULL GROUP BY ALL
"""
