-- Instants where the model-free backtested index signal differs from the previous instant's.
WITH clean AS (
    SELECT symbol, "interval", "timestamp",
           CASE WHEN isnan(b.open) THEN NULL ELSE b.open END AS open,
           CASE WHEN isnan(b.high) THEN NULL ELSE b.high END AS high,
           CASE WHEN isnan(b.low) THEN NULL ELSE b.low END AS low,
           CASE WHEN isnan(b.close) THEN NULL ELSE b.close END AS close,
           CASE WHEN isnan(b.volume) THEN NULL ELSE b.volume END AS volume
    FROM (
        SELECT symbol, "interval", "timestamp",
               arg_max({'open': open, 'high': high, 'low': low, 'close': close, 'volume': volume}, ingested_at) AS b
        FROM bars
        WHERE hour(timezone('America/New_York', "timestamp")) * 60
              + minute(timezone('America/New_York', "timestamp")) BETWEEN 570 AND 960
        GROUP BY symbol, "interval", "timestamp"
    )
),
clean_ok AS (
    SELECT * FROM clean
    WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
),
wsum AS (
    SELECT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol, sum(coalesce(weight, 0.0)) AS raw
    FROM weights GROUP BY 1
),
wn AS (
    SELECT symbol, CASE WHEN (SELECT sum(raw) FROM wsum) > 0 THEN raw / (SELECT sum(raw) FROM wsum) ELSE raw END AS weight
    FROM wsum
),
c AS (
    SELECT symbol, "timestamp", close, lag(close) OVER (PARTITION BY symbol ORDER BY "timestamp") AS prev
    FROM clean_ok WHERE "interval" = '1h' AND symbol IN (SELECT symbol FROM wn)
),
a AS (
    SELECT symbol, "timestamp",
           CASE WHEN prev IS NULL THEN 0.0 ELSE 100.0 * (close - prev) / nullif(prev, 0) END AS change_pct
    FROM c
),
r AS (
    SELECT symbol, "timestamp", CASE WHEN change_pct > 2 THEN 'strong_buy' WHEN change_pct > 0.5 THEN 'buy'
            WHEN change_pct < -2 THEN 'strong_sell' WHEN change_pct < -0.5 THEN 'sell' ELSE 'hold' END AS action
    FROM a
),
timeline AS (SELECT DISTINCT "timestamp" AS t FROM r),
grid AS (SELECT t, s.symbol FROM timeline, (SELECT DISTINCT symbol FROM r) s),
al AS (SELECT g.t, g.symbol, x.action FROM grid g ASOF JOIN r x ON g.symbol = x.symbol AND g.t >= x."timestamp"),
agg AS (
    SELECT al.t, sum(CASE al.action WHEN 'strong_sell' THEN -2 WHEN 'sell' THEN -1 WHEN 'hold' THEN 0 WHEN 'buy' THEN 1
                                    WHEN 'strong_buy' THEN 2 ELSE 0 END * coalesce(w.weight, 0.0)) AS wss
    FROM al LEFT JOIN wn w ON al.symbol = w.symbol GROUP BY al.t
),
sig AS (
    SELECT t, wss, CASE WHEN round(wss, 12) >= 0.5 THEN 'BUY /NQ' WHEN round(wss, 12) <= -0.5 THEN 'SELL /NQ' ELSE 'HOLD' END AS signal
    FROM agg
),
prev AS (SELECT t, wss, signal, lag(signal) OVER (ORDER BY t) AS previous_signal FROM sig)
SELECT t AS "timestamp", previous_signal, signal, wss FROM prev
WHERE previous_signal IS NULL OR previous_signal <> signal
