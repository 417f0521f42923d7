-- Completeness, repeats and out-of-hours counts per raw series.
SELECT symbol, "interval", 'ok' AS status,
       round(100.0 * count(*) FILTER (WHERE open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high)
             AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close)
             AND volume IS NOT NULL AND NOT isnan(volume)) / count(*), 2) AS coverage_pct,
       count(*) AS total_bars,
       greatest(195 - count(*), 0) AS missing_bars,
       count(*) - count(DISTINCT "timestamp") AS duplicate_timestamps,
       count(*) FILTER (WHERE hour(timezone('America/New_York', "timestamp")) < 9
                           OR hour(timezone('America/New_York', "timestamp")) > 16) AS outside_hours
FROM bars GROUP BY symbol, "interval"
