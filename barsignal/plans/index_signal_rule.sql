-- Inclusive and strict index signals of every weighted sentiment score.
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
wss AS (
    SELECT k.bar_time, sum(CASE k.action WHEN 'strong_sell' THEN -2 WHEN 'sell' THEN -1 WHEN 'hold' THEN 0 WHEN 'buy' THEN 1 WHEN 'strong_buy' THEN 2 ELSE 0 END * coalesce(w.weight, 0.0)) AS wss, count(*) AS n
    FROM kept k LEFT JOIN wn w ON k.symbol = w.symbol GROUP BY k.bar_time
)
SELECT bar_time, wss, CASE WHEN round(wss, 12) >= 0.5 THEN 'BUY /NQ' WHEN round(wss, 12) <= -0.5 THEN 'SELL /NQ' ELSE 'HOLD' END AS signal,
       CASE WHEN round(wss, 12) > 0.5 THEN 'LONG /NQ' WHEN round(wss, 12) < -0.5 THEN 'SHORT /NQ' ELSE 'HOLD /NQ' END AS strict_signal
FROM wss
