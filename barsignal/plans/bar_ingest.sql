-- The clean bar table: latest copy per key, session hours, complete rows.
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
)
SELECT symbol, "interval", "timestamp", open, high, low, close, volume FROM clean_ok
