-- One normalised weight per cleaned symbol.
WITH wsum AS (
    SELECT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol, sum(coalesce(weight, 0.0)) AS raw, min(line_no) AS first_line
    FROM weights GROUP BY 1
),
wn AS (
    SELECT symbol, first_line, CASE WHEN (SELECT sum(raw) FROM wsum) > 0 THEN raw / (SELECT sum(raw) FROM wsum) ELSE raw END AS weight
    FROM wsum
)
SELECT * FROM wn
