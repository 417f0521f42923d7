-- Listed symbols with or without 1h bars, with present and total counts.
WITH l AS (SELECT DISTINCT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol FROM weights),
f AS (SELECT symbol, symbol IN (SELECT symbol FROM bars WHERE "interval" = '1h') AS present FROM l)
SELECT symbol, present, (SELECT count(*) FROM f WHERE present) AS n_present, (SELECT count(*) FROM f) AS n_total FROM f
