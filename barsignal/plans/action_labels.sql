-- Five-class label of each bar with a forward return (t1 0.001, t2 0.003).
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
s1 AS (
    SELECT *,
           row_number() OVER w AS pos,
           lag(close) OVER w AS prev_close,
           lead(close) OVER w AS next_close
    FROM clean_ok
    WINDOW w AS (PARTITION BY symbol, "interval" ORDER BY "timestamp")
),
s2 AS (
    SELECT *,
           CASE WHEN prev_close IS NOT NULL THEN greatest(close - prev_close, 0.0) END AS gain,
           CASE WHEN prev_close IS NOT NULL THEN greatest(prev_close - close, 0.0) END AS loss,
           greatest(abs(high - low), coalesce(abs(high - prev_close), abs(high - low)),
                    coalesce(abs(low - prev_close), abs(high - low))) AS tr
    FROM s1
),
s3 AS (
    SELECT *,
           CASE WHEN close > 0 AND prev_close > 0 THEN ln(close) - ln(prev_close) END AS log_return,
           (high - low) / nullif(close, 0) AS range_rel,
           (close - open) / nullif(close, 0) AS body_rel,
           CASE WHEN count(close) OVER w5 = 5 THEN avg(close) OVER w5 END AS ma_s,
           CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS ma_l,
           CASE WHEN count(close) OVER w20 = 20 THEN stddev_pop(close) OVER w20 END AS volatility,
           CASE WHEN count(gain) OVER w14 = 14 THEN avg(gain) OVER w14 END AS g14,
           CASE WHEN count(loss) OVER w14 = 14 THEN avg(loss) OVER w14 END AS l14,
           CASE WHEN count(tr) OVER w14 = 14 THEN avg(tr) OVER w14 END AS atr,
           (next_close - close) / nullif(close, 0) AS r_next
    FROM s2
    WINDOW w5 AS (PARTITION BY symbol, "interval" ORDER BY "timestamp" ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
           w14 AS (PARTITION BY symbol, "interval" ORDER BY "timestamp" ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
           w20 AS (PARTITION BY symbol, "interval" ORDER BY "timestamp" ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
),
feat AS (
    SELECT *,
           (ma_s - ma_l) / nullif(ma_l, 0) AS ma_cross,
           100.0 - 100.0 / (1.0 + (g14 + 1e-9) / (l14 + 1e-9)) AS rsi,
           atr / nullif(close, 0) AS atr_rel,
           4.0 * volatility / nullif(ma_l, 0) AS bb_width
    FROM s3
)
SELECT symbol, "interval", "timestamp", r_next, CASE WHEN r_next <= -0.003 THEN 'strong_sell' WHEN r_next <= -0.001 THEN 'sell'
                WHEN r_next <= 0.001 THEN 'hold' WHEN r_next <= 0.003 THEN 'buy' ELSE 'strong_buy' END AS action FROM feat WHERE r_next IS NOT NULL
