"""DuckDB SQL equivalents of the feature jobs."""

from lendspark.plans.inputs_sql import CURRENT_RATES

RATES_WITH_FEATURES = f"""
SELECT *, lag(borrow_rate) OVER w AS rate_lag1, lag(borrow_rate, 3) OVER w AS rate_lag3,
       lag(borrow_rate, 5) OVER w AS rate_lag5,
       if(count(borrow_rate) OVER ten = 10, stddev_samp(borrow_rate) OVER ten, NULL) AS rolling_vol,
       borrow_rate - rate_lag5 AS momentum, lead(rate_date) OVER w AS next_date, lead(borrow_rate) OVER w AS next_rate
FROM ({CURRENT_RATES})
WINDOW w AS (PARTITION BY ticker ORDER BY rate_date), ten AS (PARTITION BY ticker ORDER BY rate_date ROWS 9 PRECEDING)
"""

RATE_FEATURES = f"SELECT * EXCLUDE (next_date, next_rate) FROM ({RATES_WITH_FEATURES}) WHERE rolling_vol IS NOT NULL"

LATEST_FEATURE_SNAPSHOT = (
    f"SELECT * FROM ({RATE_FEATURES}) QUALIFY rate_date = max(rate_date) OVER ()"
)

POSITIONAL_SPLIT = f"""
SELECT ticker, rate_date, row_number() OVER (ORDER BY ticker, rate_date) AS row_no,
       if(row_no <= 0.8 * count(*) OVER (), 'train', 'test') AS split
FROM ({RATE_FEATURES})
"""

NEXT_DAY_TRAINING_SET = f"""
WITH labelled AS (SELECT * FROM ({RATES_WITH_FEATURES}) WHERE rolling_vol IS NOT NULL AND next_rate IS NOT NULL),
cut AS (SELECT list(DISTINCT rate_date ORDER BY rate_date)[count(DISTINCT rate_date) * 4 // 5 + 1] FROM labelled)
SELECT *, CASE WHEN rate_date >= (FROM cut) THEN 'test' WHEN next_date < (FROM cut) THEN 'train' ELSE 'gap' END AS split
FROM labelled
"""

NAIVE_FORECAST_METRICS = f"""
SELECT scope, if(scope = 'all', '', ticker) AS ticker, count(*) AS scored_rows,
       avg((borrow_rate - rate_lag1) ** 2) AS mse, sqrt(mse) AS rmse,
       if(min(borrow_rate) < max(borrow_rate), 1 - mse / var_pop(borrow_rate), NULL) AS r2
FROM (SELECT *, unnest(['ticker', 'all']) AS scope FROM ({RATE_FEATURES}))
GROUP BY 1, 2
"""

PER_TICKER_RATE_MODELS = f"""
WITH rates AS (SELECT *, lag(borrow_rate) OVER (PARTITION BY ticker ORDER BY rate_date) AS x FROM ({CURRENT_RATES})),
lines AS (
    SELECT ticker, count(*) AS pairs, pairs >= 3 AND min(x) < max(x) AS can_fit,
           if(can_fit, regr_intercept(borrow_rate, x), NULL) AS intercept,
           if(can_fit, regr_slope(borrow_rate, x), NULL) AS slope
    FROM rates WHERE x IS NOT NULL AND borrow_rate IS NOT NULL GROUP BY ticker
)
SELECT ticker, pairs, intercept, slope, sqrt(avg((borrow_rate - intercept - slope * x) ** 2)) AS fit_rmse,
       max(rate_date) AS last_date, intercept + slope * arg_max(borrow_rate, rate_date) AS predicted_rate
FROM lines JOIN rates USING (ticker) WHERE borrow_rate IS NOT NULL GROUP BY ticker, pairs, intercept, slope
"""
