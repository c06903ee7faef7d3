"""DuckDB SQL reference queries for the trade jobs."""

from lendspark.plans.backtests_sql import SMA_BACKTEST
from lendspark.plans.inputs_sql import (
    CURRENT_BARS,
    CURRENT_LIVE_BARS,
    DAILY_INDICATORS,
    TRAILING_VOLUMES,
)

SIZED_PLANS = """
WITH cleaned AS (
    SELECT DISTINCT trade_id, account_id, planned_at, timezone('UTC', planned_at)::DATE AS plan_date, shares,
           translate(trim(ticker, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS ticker,
           if(isfinite(capital), capital, 100000) AS capital, if(isfinite(risk_pct), risk_pct, 1) AS risk_pct,
           if(isfinite(commission), commission, 10) AS commission,
           if(isfinite(slippage_pct), slippage_pct, 0.1e0) AS slippage_pct,
           if(isfinite(entry_price), entry_price, NULL) AS entry, if(isfinite(stop_price), stop_price, NULL) AS stop,
           if(isfinite(target_price), target_price, NULL) AS target
    FROM trade_plans
)
SELECT *, if(entry - stop < 0.01e0, 0.01e0, entry - stop) AS unit_risk,
       capital * (risk_pct / 100) / unit_risk AS position_size, (target - entry) / unit_risk AS risk_reward,
       coalesce(shares, try_cast(trunc(position_size) AS BIGINT)) AS trade_shares,
       trade_shares * entry + commission + trade_shares * entry * slippage_pct / 100 AS total_cost
FROM cleaned
"""

TRADE_RISK_SHEET = f"""
SELECT trade_id, unit_risk, position_size, risk_reward, trade_shares, total_cost FROM ({SIZED_PLANS})
"""

ACCOUNT_RISK_SUMMARY = f"""
SELECT account_id, count(*) AS trades, count(*) FILTER (risk_pct > 2) AS over_two_pct,
       coalesce(sum(trade_shares * unit_risk), 0) AS money_at_risk,
       coalesce(sum(trade_shares * entry), 0) AS planned_value,
       money_at_risk / max(a.capital) FILTER (isfinite(a.capital) AND a.capital > 0) AS risk_share
FROM ({SIZED_PLANS}) LEFT JOIN accounts a USING (account_id) WHERE account_id IS NOT NULL GROUP BY account_id
"""

ACCOUNT_DIVERSIFICATION = f"""
WITH holdings AS (
    SELECT account_id, sum(trade_shares * entry) AS worth, worth / sum(worth) OVER (PARTITION BY account_id) AS share
    FROM ({SIZED_PLANS})
    WHERE account_id IS NOT NULL AND ticker <> '' AND entry > 0 AND trade_shares > 0 GROUP BY account_id, ticker
)
SELECT account_id, count(*) AS tickers, sum(worth) AS planned_value, max(share) AS largest_share,
       1 / sum(share * share) AS effective_tickers
FROM holdings GROUP BY account_id
"""

PLANNED_PORTFOLIO_RISK = f"""
WITH profits AS (
    SELECT account_id, count(*) AS plans, sum(trade_shares * entry) AS worth,
           if(bar_date > (SELECT min(bar_date) FROM daily_bars),
              sum(trade_shares * entry * coalesce(daily_return, 0)), NULL) AS profit
    FROM ({SIZED_PLANS}) JOIN ({DAILY_INDICATORS}) USING (ticker)
    WHERE account_id IS NOT NULL AND isfinite(trade_shares * entry) GROUP BY account_id, bar_date
),
ranked AS (
    SELECT *, row_number() OVER (w ORDER BY profit NULLS LAST) <= ceil(count(profit) OVER w / 20) AS in_tail
    FROM profits WINDOW w AS (PARTITION BY account_id)
)
SELECT account_id, max(plans) AS plans, max(worth) AS portfolio_value, count(profit) AS days,
       avg(profit) AS mean_profit, stddev_samp(profit) AS profit_sd,
       -max(profit) FILTER (in_tail) AS value_at_risk, -avg(profit) FILTER (in_tail) AS expected_shortfall
FROM ranked GROUP BY account_id
"""

TRADE_CHECKLIST = f"""
SELECT trade_id, if(sma_long IS NULL, NULL, long_signal = 1) AS trend_is_up, stop < entry AS stop_is_below_entry,
       total_cost <= capital AS capital_suffices, risk_reward >= 2 AS reward_suffices,
       (trend_is_up AND stop_is_below_entry AND capital_suffices AND reward_suffices) IS TRUE AS is_ready
FROM ({SIZED_PLANS}) p ASOF LEFT JOIN ({SMA_BACKTEST}) s ON p.ticker = s.ticker AND plan_date > bar_date
"""

TRADE_PRICE_CHECK = f"""
SELECT trade_id, bar_ts AS market_ts, close_price AS market_price,
       100 * (entry / nullif(close_price, 0) - 1) AS entry_gap_pct
FROM ({SIZED_PLANS}) p
ASOF LEFT JOIN (SELECT * FROM ({CURRENT_LIVE_BARS}) WHERE close_price IS NOT NULL) b
ON p.ticker = b.ticker AND planned_at >= bar_ts
"""

TRADE_LIQUIDITY_CHECK = f"""
SELECT trade_id, trade_shares, avg_daily_volume, trade_shares > 0.05e0 * avg_daily_volume AS over_limit
FROM ({SIZED_PLANS}) p ASOF LEFT JOIN ({TRAILING_VOLUMES}) v ON p.ticker = v.ticker AND plan_date > bar_date
"""

TRADE_OUTCOMES = f"""
WITH exits AS (
    SELECT trade_id, entry, stop, unit_risk, count(close_price) AS later_closes,
           min(bar_date) FILTER (close_price <= stop OR close_price >= target) AS exit_date,
           arg_min(close_price, bar_date) FILTER (close_price <= stop OR close_price >= target) AS exit_price
    FROM ({SIZED_PLANS}) p LEFT JOIN ({CURRENT_BARS}) b ON p.ticker = b.ticker AND bar_date > plan_date
    WHERE planned_at IS NOT NULL AND stop < entry AND entry < target GROUP BY ALL
)
SELECT trade_id,
       CASE WHEN exit_price <= stop THEN 'stop' WHEN exit_price IS NOT NULL THEN 'target'
            WHEN later_closes > 0 THEN 'open' ELSE 'no_data' END AS outcome,
       exit_date, exit_price, (exit_price - entry) / unit_risk AS realised_ratio
FROM exits
"""

ACCOUNT_PROFIT_HISTORY = f"""
WITH closes AS (
    SELECT ticker, bar_date, close_price FROM ({CURRENT_BARS}) WHERE close_price IS NOT NULL
), positions AS (
    SELECT account_id, p.ticker, trade_shares, total_cost, bar_date AS open_date, exit_date, exit_price
    FROM ({SIZED_PLANS}) p JOIN ({TRADE_OUTCOMES}) USING (trade_id)
    ASOF JOIN closes c ON p.ticker = c.ticker AND plan_date < bar_date
    WHERE account_id IS NOT NULL AND trade_shares > 0 AND isfinite(total_cost)
), position_days AS (
    SELECT *, coalesce(exit_date > bar_date, true) AS is_open
    FROM positions JOIN (SELECT DISTINCT bar_date FROM daily_bars) ON open_date <= bar_date
)
SELECT account_id, d.bar_date, count(*) FILTER (is_open) AS open_positions,
       coalesce(sum(trade_shares * close_price) FILTER (is_open), 0) AS market_value,
       market_value - coalesce(sum(total_cost) FILTER (is_open), 0) AS open_profit,
       coalesce(sum(trade_shares * exit_price - total_cost) FILTER (NOT is_open), 0) AS realised_profit,
       open_profit + realised_profit AS total_profit
FROM position_days d ASOF JOIN closes c ON d.ticker = c.ticker AND d.bar_date >= c.bar_date
GROUP BY account_id, d.bar_date
"""
