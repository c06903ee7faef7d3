"""DuckDB SQL for the cleaned inputs, used as subqueries by the other SQL modules."""

CURRENT_BARS = """
SELECT ticker, bar_date, volume, fetched_at,
       if(isfinite(high_price), high_price, NULL) AS high_price,
       if(isfinite(low_price), low_price, NULL) AS low_price,
       if(isfinite(close_price), close_price, NULL) AS close_price
FROM daily_bars
QUALIFY row_number() OVER (PARTITION BY ticker, bar_date ORDER BY fetched_at DESC) = 1
"""

CURRENT_LIVE_BARS = """
SELECT ticker, bar_ts, timezone('UTC', bar_ts)::DATE AS bar_date, volume,
       if(isfinite(close_price), close_price, NULL) AS close_price
FROM intraday_bars
QUALIFY row_number() OVER (PARTITION BY ticker, bar_ts ORDER BY fetched_at DESC) = 1
"""

CURRENT_RATES = """
SELECT ticker, rate_date, if(isfinite(borrow_rate), borrow_rate, NULL) AS borrow_rate
FROM rate_history
QUALIFY row_number() OVER (PARTITION BY ticker, rate_date ORDER BY loaded_at DESC) = 1
"""

CALENDAR = "SELECT bar_date, row_number() OVER (ORDER BY bar_date) AS place FROM daily_bars GROUP BY bar_date"

RATE_DATES = """
SELECT rate_date, lag(rate_date) OVER w AS previous_date, lead(rate_date) OVER w AS next_date
FROM rate_history GROUP BY rate_date WINDOW w AS (ORDER BY rate_date)
"""

# Templates: ``bars`` and ``closes`` are placeholders for subqueries, ``series`` for a window specification.
ALIGN_TO_CALENDAR = """
WITH bars AS ({bars}),
grid AS (SELECT ticker, unnest((SELECT list(DISTINCT bar_date) FROM bars)) AS bar_date FROM bars GROUP BY ticker)
SELECT *, last(close_price IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY bar_date) AS filled_close
FROM grid LEFT JOIN bars USING (ticker, bar_date)
"""

WITH_INDICATORS = """
WITH filled AS (SELECT *, last(close_price IGNORE NULLS) OVER ({series}) AS price FROM ({closes})),
moves AS (
    SELECT *, price / nullif(lag(price) OVER w, 0) - 1 AS daily_return,
           price / nullif(lag(price, 5) OVER w, 0) - 1 AS price_momentum
    FROM filled WINDOW w AS ({series})
)
SELECT *, if(count(daily_return) OVER w = 10, stddev_samp(daily_return) OVER w, NULL) AS return_volatility,
       0.05e0 * return_volatility + 0.03e0 * price_momentum AS base_rate
FROM moves WINDOW w AS ({series} ROWS 9 PRECEDING)
"""

NOISE = """
0.002e0 * sqrt(-2 * ln((('0x' || md5(concat_ws('|', 42, {key}))[1:8])::BIGINT + 0.5e0) / 4294967296e0))
        * cos(2 * pi() * (('0x' || md5(concat_ws('|', 42, {key}))[9:16])::BIGINT + 0.5e0) / 4294967296e0)
"""

DAILY_WINDOW_SPEC = "PARTITION BY ticker ORDER BY bar_date"
ALIGNED_BARS = ALIGN_TO_CALENDAR.format(bars=CURRENT_BARS)
DAILY_INDICATORS = WITH_INDICATORS.format(closes=ALIGNED_BARS, series=DAILY_WINDOW_SPEC)

LATEST_LIQUIDITY = f"""
SELECT ticker,
       max(close_price) FILTER (place = last_place) AS last_close,
       count(volume) FILTER (place > last_place - 20)::INT AS volume_days,
       avg(volume::DOUBLE) FILTER (place > last_place - 20) AS avg_daily_volume
FROM ({CURRENT_BARS}) JOIN (SELECT *, max(place) OVER () AS last_place FROM ({CALENDAR})) USING (bar_date)
GROUP BY ticker
"""

TRAILING_VOLUMES = f"""
SELECT ticker, bar_date, avg(volume::DOUBLE) OVER ({DAILY_WINDOW_SPEC} ROWS 19 PRECEDING) AS avg_daily_volume
FROM ({ALIGNED_BARS})
"""
