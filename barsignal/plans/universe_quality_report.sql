-- Data quality of the universe's 1h bars, missing_file for symbols without bars.
WITH u AS (
    SELECT CAST(row_number() OVER (ORDER BY first_line, symbol) AS INTEGER) AS position, symbol
    FROM (SELECT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol, min(line_no) AS first_line FROM weights GROUP BY 1 ORDER BY 2, 1 LIMIT 10)
),
q AS (
    SELECT symbol,
       round(100.0 * count(*) FILTER (WHERE open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high)
             AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close)
             AND volume IS NOT NULL AND NOT isnan(volume)) / count(*), 2) AS coverage_pct,
       count(*) AS total_bars,
       greatest(195 - count(*), 0) AS missing_bars,
       count(*) - count(DISTINCT "timestamp") AS duplicate_timestamps,
       count(*) FILTER (WHERE hour(timezone('America/New_York', "timestamp")) < 9
                           OR hour(timezone('America/New_York', "timestamp")) > 16) AS outside_hours
    FROM bars WHERE "interval" = '1h' GROUP BY symbol
)
SELECT u.position, u.symbol, CASE WHEN q.total_bars IS NULL THEN 'missing_file' ELSE 'ok' END AS status,
       q.coverage_pct, q.total_bars, q.missing_bars, q.duplicate_timestamps, q.outside_hours
FROM u LEFT JOIN q ON u.symbol = q.symbol
