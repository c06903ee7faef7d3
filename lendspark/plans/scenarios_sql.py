"""DuckDB SQL equivalents of the scenario jobs."""

START_VALUES = """
SELECT account_id, if(isfinite(capital), capital, 100000) AS start_value, coalesce(horizon_years, 1) AS years
FROM accounts
"""

COMPOUND_PATHS = f"""
WITH steps AS (
    SELECT DISTINCT account_id, scenario, step_no, start_value,
           1 + if(isfinite(period_return), period_return, 0) AS factor
    FROM scenario_returns JOIN ({START_VALUES}) USING (account_id) WHERE step_no >= 1
)
SELECT account_id, scenario, step_no,
       start_value * product(factor) OVER (PARTITION BY account_id, scenario ORDER BY step_no) AS path_value
FROM steps
UNION ALL
SELECT DISTINCT account_id, scenario, 0, start_value FROM steps
"""

PATH_SUMMARIES = f"""
SELECT account_id, scenario, arg_max(path_value, step_no) AS final_value, max(peak - path_value) AS fall
FROM (
    SELECT *, max(path_value) OVER (PARTITION BY account_id, scenario ORDER BY step_no) AS peak FROM ({COMPOUND_PATHS})
)
GROUP BY ALL
"""

SCENARIO_OUTLOOK = f"""
SELECT account_id, start_value, count(scenario) AS paths, avg(final_value) AS expected_value
FROM ({START_VALUES}) LEFT JOIN ({PATH_SUMMARIES}) USING (account_id) GROUP BY ALL
"""

WHAT_IF_GROWTH = f"""
SELECT account_id, growth_pct, start_value, years AS horizon_years, if(isfinite(grown), grown, NULL) AS future_value
FROM (
    SELECT *, start_value * pow(1 + growth_pct / 100, years) AS grown
    FROM (SELECT *, unnest([5, 10, 15]) AS growth_pct FROM ({START_VALUES}))
)
"""

SCENARIO_RISK = f"""
SELECT account_id, count(*) AS paths, avg((start_value - final_value > 1e-9 * abs(start_value))::INT) AS loss_share,
       list(final_value ORDER BY final_value)[(paths + 19) // 20] AS tail_value,
       list_avg(list(final_value ORDER BY final_value)[:(paths + 19) // 20]) AS tail_mean, max(fall) AS worst_fall
FROM ({PATH_SUMMARIES}) JOIN ({START_VALUES}) USING (account_id) GROUP BY account_id
"""
