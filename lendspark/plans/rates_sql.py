"""DuckDB SQL equivalents of the proxy rate jobs."""

from lendspark.plans.inputs_sql import (
    CALENDAR,
    CURRENT_BARS,
    CURRENT_LIVE_BARS,
    CURRENT_RATES,
    DAILY_INDICATORS,
    DAILY_WINDOW_SPEC,
    NOISE,
    ALIGN_TO_CALENDAR,
    RATE_DATES,
    WITH_INDICATORS,
)

LAST_YEAR_OF_BARS = f"""
SELECT * FROM ({CURRENT_BARS}) WHERE bar_date > (SELECT max(bar_date) FROM daily_bars) - INTERVAL 12 MONTH
"""

LOAD_MARKET_AND_RATES = f"""
SELECT ticker, bar_date, row_number() OVER (ORDER BY ticker, bar_date) AS row_no,
       base_rate, base_rate + {NOISE.format(key="ticker, bar_date")} AS borrow_rate
FROM ({WITH_INDICATORS.format(closes=ALIGN_TO_CALENDAR.format(bars=LAST_YEAR_OF_BARS), series=DAILY_WINDOW_SPEC)})
"""

BARS_BEFORE_LAST_LOAD = """
SELECT ticker, bar_date, arg_max_null(if(isfinite(close_price), close_price, NULL), fetched_at) AS close_price
FROM daily_bars
WHERE timezone('UTC', fetched_at)::DATE < (SELECT timezone('UTC', max(fetched_at))::DATE FROM daily_bars)
GROUP BY ALL
"""

RATES_BEFORE_LAST_LOAD = WITH_INDICATORS.format(
    closes=ALIGN_TO_CALENDAR.format(bars=BARS_BEFORE_LAST_LOAD),
    series=DAILY_WINDOW_SPEC,
)

BORROW_RATES_INCREMENTAL = f"""
SELECT ticker, bar_date, now.base_rate, earlier.base_rate AS previous_rate, earlier.ticker IS NULL AS is_new
FROM ({DAILY_INDICATORS}) now
LEFT JOIN ({RATES_BEFORE_LAST_LOAD}) earlier USING (ticker, bar_date)
"""

PRICE_INDICATORS = f"SELECT ticker, bar_date, daily_return, price_momentum, return_volatility FROM ({DAILY_INDICATORS})"

LIVE_INDICATORS = WITH_INDICATORS.format(
    closes=CURRENT_LIVE_BARS, series="PARTITION BY ticker ORDER BY bar_ts"
)

INTRADAY_BORROW_RATES = f"""
SELECT ticker, bar_ts, base_rate, base_rate + {NOISE.format(key="ticker, epoch_us(bar_ts)")} AS borrow_rate
FROM ({LIVE_INDICATORS})
"""

POINT_IN_TIME_CLOSES = f"""
WITH known AS (
    SELECT ticker, c.bar_date AS night, d.bar_date,
           arg_max_null(if(isfinite(close_price), close_price, NULL), fetched_at) AS close_price
    FROM daily_bars d JOIN ({CALENDAR}) c ON greatest(d.bar_date, timezone('UTC', fetched_at)::DATE) <= c.bar_date
    GROUP BY ALL
)
SELECT *
FROM (SELECT * FROM (SELECT DISTINCT ticker, night FROM known) JOIN ({CALENDAR}) ON bar_date <= night)
LEFT JOIN known USING (ticker, night, bar_date)
"""

NIGHTLY_WINDOW_SPEC = "PARTITION BY ticker, night ORDER BY bar_date"

POINT_IN_TIME_RATES = f"""
SELECT ticker, bar_date, base_rate
FROM ({WITH_INDICATORS.format(closes=POINT_IN_TIME_CLOSES, series=NIGHTLY_WINDOW_SPEC)})
WHERE bar_date = night
"""

PROXY_AND_RECORDED = f"""
SELECT i.ticker, return_volatility, price_momentum, base_rate, borrow_rate
FROM ({DAILY_INDICATORS}) i JOIN ({CURRENT_RATES}) r ON i.ticker = r.ticker AND bar_date = rate_date
WHERE base_rate IS NOT NULL AND borrow_rate IS NOT NULL
"""

PROXY_RATE_TRACKING = f"""
SELECT ticker, count(*) AS pairs, avg(base_rate - borrow_rate) AS mean_gap,
       sqrt(avg((base_rate - borrow_rate) ** 2)) AS rmse,
       if(least(stddev_pop(base_rate), stddev_pop(borrow_rate)) >= 1e-12,
          corr(base_rate, borrow_rate), NULL) AS correlation
FROM ({PROXY_AND_RECORDED}) GROUP BY ticker
"""

# Each weight is the slope of the rate on that regressor's residual after regressing it on the other (Frisch-Waugh-Lovell).
PROXY_WEIGHT_CALIBRATION = f"""
WITH observed AS (SELECT return_volatility AS v, price_momentum AS m, borrow_rate AS y FROM ({PROXY_AND_RECORDED})),
own_parts AS (
    SELECT *, v - m * regr_slope(v, m) OVER () AS own_v, m - v * regr_slope(m, v) OVER () AS own_m FROM observed
),
weighted AS (
    SELECT *, regr_slope(y, own_v) OVER () AS wv, regr_slope(y, own_m) OVER () AS wm
    FROM own_parts WHERE isfinite(own_v) AND isfinite(own_m)
    QUALIFY var_pop(own_v) OVER () > 1e-12 * var_pop(v) OVER ()
)
SELECT (SELECT count(*) FROM observed) AS observations, avg(y - wv * v - wm * m) AS intercept,
       max(wv) AS volatility_weight, max(wm) AS momentum_weight, stddev_pop(y - wv * v - wm * m) AS noise_sd,
       1 - noise_sd ** 2 / nullif(var_pop(y), 0) AS r2
FROM weighted
"""

TOP_RATES_BY_DATE = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY rate_date ORDER BY borrow_rate DESC, ticker) AS rate_rank
    FROM ({CURRENT_RATES}) JOIN ({RATE_DATES}) USING (rate_date) WHERE borrow_rate IS NOT NULL
)
SELECT now.rate_date, now.rate_rank, now.ticker, now.borrow_rate, earlier.rate_rank AS previous_rank
FROM ranked now LEFT JOIN ranked earlier ON earlier.ticker = now.ticker AND earlier.rate_date = now.previous_date
WHERE now.rate_rank <= 10
"""
