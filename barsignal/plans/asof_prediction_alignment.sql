-- Every weights symbol's latest kept prediction at each instant of the anchor timeline.
WITH wsum AS (
    SELECT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol, sum(coalesce(weight, 0.0)) AS raw, min(line_no) AS first_line
    FROM weights GROUP BY 1
),
wn AS (
    SELECT symbol, first_line, CASE WHEN (SELECT sum(raw) FROM wsum) > 0 THEN raw / (SELECT sum(raw) FROM wsum) ELSE raw END AS weight
    FROM wsum
),
kept AS (
    SELECT symbol, bar_time, p.action AS action, p.confidence AS confidence, p.model_version AS model_version
    FROM (
        SELECT symbol, bar_time,
               arg_max({'action': lower(regexp_replace(action, '^\s+|\s+$', '', 'g')), 'confidence': confidence, 'model_version': model_version},
                       (scored_at, prediction_id)) AS p
        FROM prediction_log GROUP BY symbol, bar_time
    )
),
ws AS (SELECT * FROM kept WHERE symbol IN (SELECT symbol FROM wn)),
anchor AS (
    SELECT symbol FROM wn WHERE symbol IN (SELECT symbol FROM ws) ORDER BY first_line, symbol LIMIT 1
),
timeline AS (SELECT DISTINCT bar_time AS t FROM ws WHERE symbol = (SELECT symbol FROM anchor)),
grid AS (SELECT t, s.symbol FROM timeline, (SELECT DISTINCT symbol FROM ws) s),
aligned AS (
    SELECT g.t, g.symbol, k.bar_time, k.action, k.confidence
    FROM grid g ASOF JOIN ws k ON g.symbol = k.symbol AND g.t >= k.bar_time
)
SELECT * FROM aligned
