"""DuckDB SQL equivalents of the market data jobs."""

from lendspark.plans.files_sql import MARKET_FILE_ROWS
from lendspark.plans.inputs_sql import (
    ALIGNED_BARS,
    CALENDAR,
    CURRENT_BARS,
    CURRENT_LIVE_BARS,
    LATEST_LIQUIDITY,
)

DAILY_BARS_UPSERT = f"""
SELECT ticker, bar_date, close_price, volume, fetched_at, first_fetched_at
FROM ({CURRENT_BARS})
JOIN (SELECT ticker, bar_date, min(fetched_at) AS first_fetched_at FROM daily_bars GROUP BY ALL)
USING (ticker, bar_date)
"""

MARKET_BACKFILL_MERGE = f"""
WITH archive AS (
    SELECT * FROM ({MARKET_FILE_ROWS}) WHERE close_price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, bar_date ORDER BY written_at DESC, file_id DESC, line_no DESC) = 1
),
paired AS (
    SELECT ticker, bar_date, v, a,
           CASE WHEN v.fetched_at IS NULL THEN 'inserted'
                WHEN v.close_price IS NULL AND a.file_id IS NOT NULL THEN 'repaired'
                ELSE 'kept' END AS action
    FROM ({CURRENT_BARS}) v FULL JOIN archive a USING (ticker, bar_date)
)
SELECT ticker, bar_date,
       if(action = 'kept', v.close_price, a.close_price) AS close_price,
       if(action = 'kept', v.volume::DOUBLE, a.volume) AS volume,
       action, if(action = 'kept', NULL, a.file_id) AS file_id
FROM paired
"""

BAR_VALIDATION = f"""
SELECT ticker, bar_date,
       unnest(list_filter([
           if(close_price IS NULL, 'missing_close', NULL),
           if(close_price <= 0, 'non_positive_close', NULL),
           if(volume IS NULL, 'missing_volume', NULL),
           if(volume < 0, 'negative_volume', NULL),
           if(high_price < low_price, 'crossed_range', NULL),
           if(close_price > high_price OR close_price < low_price, 'close_outside_range', NULL)
       ], lambda rule: rule IS NOT NULL)) AS reason,
       close_price, volume, fetched_at
FROM ({CURRENT_BARS})
"""

BAR_REVISIONS = """
WITH versions AS (
    SELECT DISTINCT ticker, bar_date, fetched_at, if(isfinite(close_price), close_price, NULL) AS price, volume
    FROM daily_bars
)
SELECT ticker, bar_date, fetched_at, (row_number() OVER w)::INT AS version_no,
       lag(price) OVER w AS old_close, price AS new_close, lag(volume) OVER w AS old_volume, volume AS new_volume,
       new_close / nullif(old_close, 0) AS close_ratio
FROM versions WINDOW w AS (PARTITION BY ticker, bar_date ORDER BY fetched_at)
QUALIFY version_no > 1 AND (old_close IS DISTINCT FROM new_close OR old_volume IS DISTINCT FROM new_volume)
"""

TICKER_UNIVERSE = f"""
WITH spans AS (
    SELECT ticker, row_number() OVER (ORDER BY ticker) AS ticker_no,
           count(*) AS bars, count(close_price) AS priced_bars,
           min(bar_date) FILTER (close_price IS NOT NULL) AS first_date,
           max(bar_date) FILTER (close_price IS NOT NULL) AS last_date
    FROM ({CURRENT_BARS}) GROUP BY ticker
)
SELECT *, (SELECT nullif(count(*), 0) FROM ({CALENDAR}) WHERE bar_date BETWEEN first_date AND last_date)
          - priced_bars AS missing_dates
FROM spans
"""

CALENDAR_ALIGN = f"""
SELECT ticker, bar_date, fetched_at IS NOT NULL AS has_bar, close_price, volume, filled_close,
       (place - max(if(close_price IS NULL, NULL, place)) OVER (PARTITION BY ticker ORDER BY place))::INT AS stale_rows
FROM ({ALIGNED_BARS}) JOIN ({CALENDAR}) USING (bar_date)
"""

BAR_GAPS = f"""
WITH runs AS (
    SELECT *, count(close_price) OVER w AS run, lead(close_price) OVER w AS next_close
    FROM ({ALIGNED_BARS}) WINDOW w AS (PARTITION BY ticker ORDER BY bar_date)
)
SELECT ticker, min(bar_date) AS gap_start, max(bar_date) AS gap_end, count(*)::INT AS gap_dates,
       max(filled_close) AS close_before, max(next_close) AS close_after
FROM runs WHERE close_price IS NULL AND run > 0 GROUP BY ticker, run
"""

LIQUIDITY_SNAPSHOT = f"""
SELECT *, if(avg_daily_volume >= 0, floor(0.05e0 * avg_daily_volume)::BIGINT, NULL) AS liquidity_cap
FROM ({LATEST_LIQUIDITY})
"""

BAR_RESAMPLE = f"""
SELECT bar_interval, ticker, period_start, arg_max(close_price, bar_date) AS close_price,
       sum(volume)::BIGINT AS volume, count(*) AS bars
FROM (
    SELECT *, unnest(['1wk', '1mo']) AS bar_interval,
           unnest([date_trunc('week', bar_date), date_trunc('month', bar_date)])::DATE AS period_start
    FROM ({CURRENT_BARS})
)
GROUP BY ALL
"""

INTRADAY_RESAMPLE = f"""
SELECT interval_minutes, ticker,
       timezone('UTC', time_bucket(to_minutes(interval_minutes), timezone('UTC', bar_ts))) AS period_start,
       arg_max(close_price, bar_ts) AS close_price, sum(volume)::BIGINT AS volume, count(*) AS bars
FROM (SELECT *, unnest([5, 60]) AS interval_minutes FROM ({CURRENT_LIVE_BARS}))
GROUP BY ALL
"""

DAILY_INTRADAY_RECONCILE = f"""
WITH live AS (
    SELECT ticker, bar_date, arg_max(close_price, bar_ts) AS live_close
    FROM ({CURRENT_LIVE_BARS}) WHERE close_price IS NOT NULL GROUP BY ALL
),
daily AS (
    SELECT ticker, bar_date, close_price AS daily_close
    FROM ({CURRENT_BARS}) WHERE close_price IS NOT NULL AND bar_date IN (SELECT bar_date FROM live)
)
SELECT ticker, bar_date,
       CASE WHEN live_close IS NULL THEN 'daily_only'
            WHEN daily_close IS NULL THEN 'live_only' ELSE 'both' END AS coverage,
       live_close, daily_close, live_close / nullif(daily_close, 0) - 1 AS close_gap
FROM live FULL JOIN daily USING (ticker, bar_date)
"""
