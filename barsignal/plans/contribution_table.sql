-- Per-symbol breakdown of the logged-prediction signal, heaviest weight first.
WITH wsum AS (
    SELECT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol, sum(coalesce(weight, 0.0)) AS raw, min(line_no) AS first_line
    FROM weights GROUP BY 1
),
wn AS (
    SELECT symbol, first_line, CASE WHEN (SELECT sum(raw) FROM wsum) > 0 THEN raw / (SELECT sum(raw) FROM wsum) ELSE raw END AS weight
    FROM wsum
),
newest AS (
    SELECT symbol, p.bar_time AS bar_time, p.action AS action, p.confidence AS confidence
    FROM (
        SELECT symbol,
               arg_max({'bar_time': bar_time, 'action': lower(regexp_replace(action, '^\s+|\s+$', '', 'g')), 'confidence': confidence},
                       (bar_time, scored_at, prediction_id)) AS p
        FROM prediction_log WHERE scored_at <= (SELECT max(scored_at) FROM prediction_log) GROUP BY symbol
    )
),
contrib AS (
    SELECT n.symbol, n.bar_time, n.action, n.confidence, coalesce(w.weight, 0.0) AS weight,
           CASE n.action WHEN 'strong_sell' THEN -2 WHEN 'sell' THEN -1 WHEN 'hold' THEN 0 WHEN 'buy' THEN 1 WHEN 'strong_buy' THEN 2 ELSE 0 END * coalesce(w.weight, 0.0) AS contrib
    FROM newest n LEFT JOIN wn w ON n.symbol = w.symbol
)
SELECT CAST(row_number() OVER (ORDER BY weight DESC, symbol) AS INTEGER) AS rank, symbol, action, confidence, weight, contrib
FROM contrib
