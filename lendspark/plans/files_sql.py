"""DuckDB SQL equivalents of the CSV import and export jobs."""

from lendspark.plans.inputs_sql import CURRENT_BARS, NOISE, WITH_INDICATORS

CELL_AS_NUMBER = r"""
if(regexp_full_match({cell}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
   AND isfinite(try_cast({cell} AS DOUBLE)), try_cast({cell} AS DOUBLE), NULL)
"""

ARCHIVE_LINES = r"""
WITH files AS (
    SELECT file_id, written_at,
           regexp_split_to_array(nullif(regexp_replace(csv_text, '^' || chr(65279), ''), ''), '\r?\n') AS lines,
           string_split(lines[1], ',') AS names,
           CASE WHEN lines IS NULL THEN 'empty_file'
                WHEN NOT list_contains(names, 'Date') THEN 'no_date_column'
                WHEN len(list_distinct(names)) < len(names) THEN 'repeated_column' END AS file_fault
    FROM {archive}
),
numbered AS (
    SELECT * EXCLUDE (lines), unnest(lines) AS line_text,
           unnest(generate_series(1, coalesce(len(lines), 1)))::INT AS line_no
    FROM files
)
SELECT *, string_split(line_text, ',') AS cells, cells[list_position(names, 'Date')] AS date_cell,
       if(date_cell GLOB '[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]' AND date_cell >= '0001',
          try_cast(date_cell AS DATE), NULL) AS line_date,
       file_fault IS NULL AND line_no > 1 AND len(cells) = len(names) AND line_date IS NOT NULL AS is_kept
FROM numbered
"""

MARKET_LINES = ARCHIVE_LINES.format(archive="market_files")

MARKET_FILE_ROWS = f"""
SELECT file_id, written_at, line_no, name[:-7] AS ticker, line_date AS bar_date,
       {CELL_AS_NUMBER.format(cell="close_cell")} AS close_price,
       {CELL_AS_NUMBER.format(cell="cells[list_position(names, ticker || '_Volume')]")} AS volume
FROM (SELECT *, unnest(names) AS name, unnest(cells) AS close_cell FROM ({MARKET_LINES}) WHERE is_kept)
WHERE ends_with(name, '_Close')
"""

MARKET_FILES_IMPORT = f"SELECT * EXCLUDE (written_at) FROM ({MARKET_FILE_ROWS})"

MARKET_FILES_QUARANTINE = f"""
WITH checked AS (
    SELECT file_id, line_no,
           CASE WHEN line_no = 1 THEN file_fault
                WHEN file_fault IS NOT NULL OR line_text = '' THEN NULL
                WHEN len(cells) <> len(names) THEN 'cell_count'
                WHEN line_date IS NULL THEN 'bad_date'
                WHEN len(list_filter(list_zip(names, cells), lambda pair:
                         (ends_with(pair[1], '_Close') OR ends_with(pair[1], '_Volume'))
                         AND pair[2] <> '' AND {CELL_AS_NUMBER.format(cell="pair[2]")} IS NULL)) > 0 THEN 'bad_number'
                WHEN line_date <= lag(line_date) OVER (PARTITION BY file_id, is_kept ORDER BY line_no) THEN 'date_order'
           END AS reason,
           line_text
    FROM ({MARKET_LINES})
)
SELECT * FROM checked WHERE reason IS NOT NULL
"""

BORROW_RATES_FROM_FILES = f"""
SELECT file_id, ticker, line_no, bar_date,
       row_number() OVER (PARTITION BY file_id ORDER BY ticker, bar_date, line_no) AS row_no,
       base_rate, base_rate + {NOISE.format(key="file_id, line_no, ticker")} AS borrow_rate
FROM ({WITH_INDICATORS.format(closes=MARKET_FILE_ROWS, series="PARTITION BY file_id, ticker ORDER BY line_no")})
"""

RATE_FEEDS_UNION = f"""
SELECT 'file' AS feed, file_id, cells[list_position(names, 'Ticker')] AS ticker, line_date AS rate_date,
       {CELL_AS_NUMBER.format(cell="cells[list_position(names, 'SyntheticBorrowRate')]")} AS borrow_rate
FROM ({ARCHIVE_LINES.format(archive="rate_files")})
WHERE is_kept AND ticker <> '' AND list_contains(names, 'SyntheticBorrowRate')
UNION ALL
SELECT 'history', NULL, ticker, rate_date, if(isfinite(borrow_rate), borrow_rate, NULL) FROM rate_history
"""

REQUESTED_TICKERS = """
SELECT DISTINCT *
FROM (
    SELECT request_id, coalesce(period_months, 12) AS months,
           unnest(coalesce(tickers, (SELECT list(ticker) FROM watchlist))) AS ticker
    FROM fetch_requests
)
WHERE ticker IS NOT NULL
"""

REQUESTED_BARS = f"""
SELECT request_id, ticker, bar_date, close_price, volume
FROM ({REQUESTED_TICKERS}) JOIN ({CURRENT_BARS}) USING (ticker)
WHERE bar_date > (SELECT max(bar_date) FROM daily_bars) - to_months(least(greatest(months, 0), 1200000))
"""

MARKET_DATA_EXPORT = f"""
WITH kept AS ({REQUESTED_BARS}),
layout AS (
    SELECT request_id, ticker,
           (1 + row_number() OVER (PARTITION BY request_id ORDER BY ticker))::INT AS close_column,
           (close_column + count(*) OVER (PARTITION BY request_id))::INT AS volume_column
    FROM ({REQUESTED_TICKERS})
)
SELECT request_id, bar_date, ticker, close_column, volume_column, close_price, volume
FROM (SELECT DISTINCT request_id, bar_date FROM kept)
JOIN layout USING (request_id)
LEFT JOIN kept USING (request_id, ticker, bar_date)
"""

INTERVAL_CELLS = f"""
SELECT request_id, bar_interval, ticker,
       date_trunc(if(bar_interval = '1wk', 'week', 'month'), bar_date)::DATE AS period_start,
       arg_max(close_price, bar_date) AS close_price, sum(volume)::BIGINT AS volume,
       1 + row_number() OVER (PARTITION BY request_id, bar_interval, ticker ORDER BY period_start) AS line_no
FROM (SELECT *, unnest(['1wk', '1mo']) AS bar_interval FROM ({MARKET_DATA_EXPORT}))
GROUP BY request_id, bar_interval, ticker, period_start
"""

INTERVAL_WINDOW_SPEC = (
    "PARTITION BY request_id, bar_interval, ticker ORDER BY period_start"
)

INTERVAL_MARKET_AND_RATES = f"""
SELECT request_id, bar_interval, ticker, period_start, close_price, volume, base_rate,
       base_rate + {NOISE.format(key="request_id, line_no, ticker, bar_interval")} AS borrow_rate
FROM ({WITH_INDICATORS.format(closes=INTERVAL_CELLS, series=INTERVAL_WINDOW_SPEC)})
"""
