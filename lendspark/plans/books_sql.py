"""DuckDB SQL equivalents of the per-book allocation jobs."""

# SQL templates. ``candidates`` is a subquery with columns ticker, predicted_rate, cap_shares and budget.
WHOLE_SHARES = "coalesce(try_cast(floor({amount}) AS BIGINT), 9223372036854775807)"

FILL_BY_RATE = """
SELECT *, budget - sum(cap_shares) OVER w + cap_shares AS unclaimed,
       if(predicted_rate > 0, greatest(0, least(cap_shares, unclaimed)), 0)::BIGINT AS allocation_shares
FROM ({candidates}) WINDOW w AS (PARTITION BY {book} ORDER BY predicted_rate DESC, ticker)
"""

BOOK_SETTINGS = """
SELECT book_id, coalesce(total_inventory, 1000000) AS budget,
       coalesce(cap_fraction, 0.2e0) AS most, coalesce(liquidity_fraction, 0.05e0) AS liquid,
       budget >= 0 AND isfinite(most) AND most >= 0 AND isfinite(liquid) AND liquid >= 0 AS is_usable
FROM books
"""

SCREENED_CANDIDATES = f"""
SELECT *, CASE WHEN is_usable IS NULL THEN 'unknown_book'
               WHEN NOT is_usable THEN 'bad_settings'
               WHEN isfinite(predicted_rate) IS NOT TRUE THEN 'bad_rate'
               WHEN (isfinite(avg_daily_volume) AND avg_daily_volume >= 0) IS NOT TRUE THEN 'bad_volume' END AS reason
FROM book_candidates LEFT JOIN ({BOOK_SETTINGS}) USING (book_id)
QUALIFY row_number() OVER (PARTITION BY book_id, ticker ORDER BY submitted_at DESC) = 1
"""

CAPPED_CANDIDATES = f"""
SELECT *, {WHOLE_SHARES.format(amount="most * budget")} AS concentration_cap,
       {WHOLE_SHARES.format(amount="liquid * avg_daily_volume")} AS liquidity_cap,
       least(concentration_cap, liquidity_cap) AS cap_shares
FROM ({SCREENED_CANDIDATES}) WHERE reason IS NULL
"""

BOOK_ALLOCATIONS = FILL_BY_RATE.format(candidates=CAPPED_CANDIDATES, book="book_id")

ALLOCATE_INVENTORY = f"""
SELECT book_id, ticker, predicted_rate, allocation_shares,
       row_number() OVER (PARTITION BY book_id ORDER BY allocation_shares DESC, ticker) AS allocation_rank
FROM ({BOOK_ALLOCATIONS})
"""

ALLOCATION_INPUT_REJECTS = f"""
SELECT book_id, ticker, submitted_at, reason FROM ({SCREENED_CANDIDATES}) WHERE reason IS NOT NULL
"""

ALLOCATION_LIMITS = f"""
SELECT book_id, ticker, concentration_cap, liquidity_cap, allocation_shares,
       CASE WHEN predicted_rate <= 0 THEN 'rate' WHEN allocation_shares < cap_shares THEN 'inventory'
            WHEN liquidity_cap < concentration_cap THEN 'liquidity' ELSE 'concentration' END AS limited_by
FROM ({BOOK_ALLOCATIONS})
"""

ALLOCATION_TOTALS = f"""
SELECT book_id, count(*) FILTER (allocation_shares > 0) AS funded_tickers,
       coalesce(sum(allocation_shares), 0)::BIGINT AS shares_used, max(b.budget) - shares_used AS shares_left,
       coalesce(sum(predicted_rate * allocation_shares), 0) AS expected_income,
       greatest(max(predicted_rate) FILTER (allocation_shares < cap_shares), 0) AS marginal_rate
FROM ({BOOK_SETTINGS}) b LEFT JOIN ({BOOK_ALLOCATIONS}) USING (book_id)
WHERE b.is_usable GROUP BY book_id
"""

CANDIDATES_WITHOUT_VOLUME = f"""
SELECT *, {WHOLE_SHARES.format(amount="least(most * budget, liquid * budget)")} AS cap_shares
FROM ({SCREENED_CANDIDATES}) WHERE reason IS NULL OR reason = 'bad_volume'
"""

ALLOCATE_WITHOUT_VOLUME = f"""
SELECT book_id, ticker, predicted_rate, allocation_shares
FROM ({FILL_BY_RATE.format(candidates=CANDIDATES_WITHOUT_VOLUME, book="book_id")})
"""

SWEEP_CANDIDATES = f"""
WITH by_inventory AS (
    SELECT *, budget AS inventory, unnest([50, 100, 200]) AS inventory_pct FROM ({CAPPED_CANDIDATES})
),
by_cap AS (SELECT * EXCLUDE (budget), unnest([10, 20, 40]) AS cap_pct FROM by_inventory),
by_liquidity AS (SELECT *, unnest([2, 5, 10]) AS liquidity_pct FROM by_cap)
SELECT book_id, inventory_pct, cap_pct, liquidity_pct, ticker, predicted_rate,
       least(inventory::HUGEINT * inventory_pct // 100, 9223372036854775807)::BIGINT AS budget,
       least(cap_pct / 100 * budget, liquidity_pct / 100 * avg_daily_volume) AS exact_cap,
       {WHOLE_SHARES.format(amount="exact_cap")} AS cap_shares
FROM by_liquidity
"""

ALLOCATION_PARAMETER_SWEEP = f"""
SELECT book_id, inventory_pct, cap_pct, liquidity_pct, count(*) FILTER (allocation_shares > 0) AS funded_tickers,
       sum(allocation_shares)::BIGINT AS shares_used, sum(predicted_rate * allocation_shares) AS expected_income
FROM ({FILL_BY_RATE.format(candidates=SWEEP_CANDIDATES, book="book_id, inventory_pct, cap_pct, liquidity_pct")})
GROUP BY ALL
"""

TICKER_CROWDING = f"""
SELECT ticker, count(*) FILTER (allocation_shares > 0) AS funding_books,
       least(sum(allocation_shares), 9223372036854775807)::BIGINT AS total_shares,
       {WHOLE_SHARES.format(amount="0.05e0 * max(avg_daily_volume)")} AS market_limit,
       least(greatest(sum(allocation_shares) - floor(least(0.05e0 * max(avg_daily_volume), 1e37))::HUGEINT, 0),
             9223372036854775807)::BIGINT AS excess_shares
FROM ({BOOK_ALLOCATIONS}) GROUP BY ticker HAVING funding_books > 0
"""
