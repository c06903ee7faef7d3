"""DuckDB SQL equivalents of the SMA crossover backtest jobs."""

from lendspark.plans.inputs_sql import (
    ALIGNED_BARS,
    CURRENT_LIVE_BARS,
    DAILY_WINDOW_SPEC,
)

# SQL template: ``closes`` is a subquery, ``series`` a window spec, and ``short`` and ``long`` are SMA window lengths.
CROSSOVER = """
WITH filled AS (SELECT *, last(close_price IGNORE NULLS) OVER ({series}) AS price FROM ({closes})),
signals AS (
    SELECT *, {short} AS short_window, {long} AS long_window,
           if(count(price) OVER s = {short}, avg(price) OVER s, NULL) AS sma_short,
           if(count(price) OVER l = {long}, avg(price) OVER l, NULL) AS sma_long,
           if(sma_short - sma_long > 1e-9 * abs(sma_long), 1, 0) AS long_signal
    FROM filled WINDOW s AS ({series} ROWS {short} - 1 PRECEDING), l AS ({series} ROWS {long} - 1 PRECEDING)
),
steps AS (
    SELECT *, long_signal > lag(long_signal) OVER w AS enters,
           lag(long_signal) OVER w * (price / nullif(lag(price) OVER w, 0) - 1) AS strategy_return
    FROM signals WINDOW w AS ({series})
),
grown AS (SELECT *, product(1 + coalesce(strategy_return, 0)) OVER ({series}) AS growth FROM steps)
SELECT *, 1 - growth / max(growth) OVER ({series}) AS drawdown FROM grown
"""

SMA_BACKTEST = f"""
SELECT ticker, bar_date, sma_short, sma_long, long_signal, strategy_return, growth
FROM ({CROSSOVER.format(closes=ALIGNED_BARS, series=DAILY_WINDOW_SPEC, short=5, long=20)})
"""

SMA_WINDOW_SWEEP = " UNION ALL ".join(f"""
    SELECT ticker, short_window, long_window, arg_max(growth, bar_date) AS final_growth,
           count(*) FILTER (enters) AS entries, sum(long_signal)::BIGINT AS days_long, max(drawdown) AS max_drawdown
    FROM ({CROSSOVER.format(closes=ALIGNED_BARS, series=DAILY_WINDOW_SPEC, short=short, long=long)}) GROUP BY ALL
    """ for short in (5, 10) for long in (20, 50, 100))

INTRADAY_SMA_BACKTEST = f"""
SELECT ticker, bar_date, count(*) AS bars, count(*) FILTER (enters) AS entries,
       arg_max(if(abs(growth) < 1e-300, 0, growth), bar_ts) AS growth
FROM ({CROSSOVER.format(closes=CURRENT_LIVE_BARS, series="PARTITION BY ticker ORDER BY bar_ts", short=5, long=20)})
GROUP BY ALL
"""
