-- Weighted rule-based actions of each weights symbol's latest 1h price change.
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
    SELECT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol, sum(coalesce(weight, 0.0)) AS raw, min(line_no) AS first_line
    FROM weights GROUP BY 1
),
wn AS (
    SELECT symbol, first_line, CASE WHEN (SELECT sum(raw) FROM wsum) > 0 THEN raw / (SELECT sum(raw) FROM wsum) ELSE raw END AS weight
    FROM wsum
),
c AS (
    SELECT symbol, "timestamp", close, lag(close) OVER (PARTITION BY symbol ORDER BY "timestamp") AS prev
    FROM clean_ok WHERE "interval" = '1h' AND symbol IN (SELECT symbol FROM wn)
),
p AS (
    SELECT symbol, "timestamp", close, CASE WHEN prev IS NULL THEN 0.0 ELSE 100.0 * (close - prev) / nullif(prev, 0) END AS change_pct
    FROM c
),
a AS (
    SELECT *, CASE WHEN change_pct > 2 THEN 'strong_buy' WHEN change_pct > 0.5 THEN 'buy'
            WHEN change_pct < -2 THEN 'strong_sell' WHEN change_pct < -0.5 THEN 'sell' ELSE 'hold' END AS action
    FROM p
),
latest AS (SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY "timestamp" DESC) = 1),
r AS (
    SELECT l.symbol, l.close, l.change_pct, l.action, w.weight, CASE l.action WHEN 'strong_sell' THEN -2 WHEN 'sell' THEN -1 WHEN 'hold' THEN 0 WHEN 'buy' THEN 1 WHEN 'strong_buy' THEN 2 ELSE 0 END * w.weight AS contrib
    FROM latest l JOIN wn w ON l.symbol = w.symbol
)
SELECT symbol, close, change_pct, action, weight, contrib, sum(contrib) OVER () AS wss, count(*) OVER () AS n,
       CASE WHEN round(sum(contrib) OVER (), 12) >= 0.5 THEN 'BUY /NQ' WHEN round(sum(contrib) OVER (), 12) <= -0.5 THEN 'SELL /NQ' ELSE 'HOLD' END AS signal,
       CASE WHEN round(sum(contrib) OVER (), 12) > 0.5 THEN 'BULLISH' WHEN round(sum(contrib) OVER (), 12) < -0.5 THEN 'BEARISH' ELSE 'NEUTRAL' END AS stance
FROM r
