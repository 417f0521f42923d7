-- Earliest non-late clean copy of each bar key (lateness: 6 hours after the bar ends).
WITH c AS (
    SELECT symbol, "interval", "timestamp",
           CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
           CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
           CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
           CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
           ingested_at
    FROM bars
    WHERE hour(timezone('America/New_York', "timestamp")) * 60
          + minute(timezone('America/New_York', "timestamp")) BETWEEN 570 AND 960
),
ok AS (
    SELECT * FROM c
    WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
      AND ingested_at <= "timestamp" + CASE "interval" WHEN '1h' THEN INTERVAL 1 HOUR WHEN '5m' THEN INTERVAL 5 MINUTE
                                                    WHEN '1m' THEN INTERVAL 1 MINUTE END + INTERVAL 6 HOUR
)
SELECT symbol, "interval", "timestamp", b.open AS open, b.high AS high, b.low AS low, b.close AS close, b.volume AS volume
FROM (
    SELECT symbol, "interval", "timestamp",
           arg_min({'open': open, 'high': high, 'low': low, 'close': close, 'volume': volume}, ingested_at) AS b
    FROM ok GROUP BY symbol, "interval", "timestamp"
)
