-- Two-sample KS drift of each model input between the baseline and current periods.
WITH uni AS (
    SELECT symbol FROM (SELECT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol, min(line_no) AS first_line FROM weights GROUP BY 1 ORDER BY 2, 1 LIMIT 10)
),
clean AS (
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
    FROM clean_ok WHERE "interval" = '1h' AND symbol IN (SELECT symbol FROM uni)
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
),
thr_raw AS (
    SELECT count(*) AS m, quantile_cont(abs(r_next), 0.4) AS q40, quantile_cont(abs(r_next), 0.8) AS q80
    FROM feat WHERE r_next IS NOT NULL
),
thr AS (
    SELECT CASE WHEN m < 10 THEN 0.001 ELSE q40 END AS t1,
           CASE WHEN m < 10 THEN 0.003 WHEN q80 <= q40 THEN 2 * q40 ELSE q80 END AS t2, m AS n
    FROM thr_raw
),
pool AS (
    SELECT symbol, "timestamp", log_return, range_rel, body_rel, ma_s, ma_l, ma_cross, volatility, rsi, atr_rel, bb_width, volume, r_next,
           CASE WHEN r_next <= -thr.t2 THEN 'strong_sell' WHEN r_next <= -thr.t1 THEN 'sell'
                WHEN r_next <= thr.t1 THEN 'hold' WHEN r_next <= thr.t2 THEN 'buy' ELSE 'strong_buy' END AS action
    FROM feat, thr
    WHERE pos > 20 AND r_next IS NOT NULL AND log_return IS NOT NULL AND range_rel IS NOT NULL AND body_rel IS NOT NULL AND ma_s IS NOT NULL AND ma_l IS NOT NULL AND ma_cross IS NOT NULL AND volatility IS NOT NULL AND rsi IS NOT NULL AND atr_rel IS NOT NULL AND bb_width IS NOT NULL AND volume IS NOT NULL
),
ranked AS (SELECT *, row_number() OVER (ORDER BY "timestamp", symbol) AS rk, count(*) OVER () AS n_all FROM pool),
per AS (SELECT *, CASE WHEN rk <= floor(n_all * 0.7) THEN 'baseline' ELSE 'current' END AS period FROM ranked),
long AS (
    SELECT 'log_return' AS feature, 0 AS ord, CAST(log_return AS DOUBLE) AS value, period FROM per
    UNION ALL SELECT 'range_rel' AS feature, 1 AS ord, CAST(range_rel AS DOUBLE) AS value, period FROM per
    UNION ALL SELECT 'body_rel' AS feature, 2 AS ord, CAST(body_rel AS DOUBLE) AS value, period FROM per
    UNION ALL SELECT 'ma_s' AS feature, 3 AS ord, CAST(ma_s AS DOUBLE) AS value, period FROM per
    UNION ALL SELECT 'ma_l' AS feature, 4 AS ord, CAST(ma_l AS DOUBLE) AS value, period FROM per
    UNION ALL SELECT 'ma_cross' AS feature, 5 AS ord, CAST(ma_cross AS DOUBLE) AS value, period FROM per
    UNION ALL SELECT 'volatility' AS feature, 6 AS ord, CAST(volatility AS DOUBLE) AS value, period FROM per
    UNION ALL SELECT 'rsi' AS feature, 7 AS ord, CAST(rsi AS DOUBLE) AS value, period FROM per
    UNION ALL SELECT 'atr_rel' AS feature, 8 AS ord, CAST(atr_rel AS DOUBLE) AS value, period FROM per
    UNION ALL SELECT 'bb_width' AS feature, 9 AS ord, CAST(bb_width AS DOUBLE) AS value, period FROM per
    UNION ALL SELECT 'volume' AS feature, 10 AS ord, CAST(volume AS DOUBLE) AS value, period FROM per
),
names AS (SELECT DISTINCT feature, ord FROM long),
vals AS (
    SELECT feature, value, count(*) FILTER (WHERE period = 'baseline') AS a, count(*) FILTER (WHERE period = 'current') AS b
    FROM long WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY feature, value
),
cdf AS (
    SELECT feature, sum(a) OVER (PARTITION BY feature ORDER BY value) AS ca, sum(b) OVER (PARTITION BY feature ORDER BY value) AS cb,
           sum(a) OVER (PARTITION BY feature) AS n, sum(b) OVER (PARTITION BY feature) AS m
    FROM vals
),
ks AS (
    SELECT feature, max(abs(ca / nullif(n, 0) - cb / nullif(m, 0))) AS d, max(n) AS n, max(m) AS m FROM cdf GROUP BY feature
),
lam AS (
    SELECT feature, d, n, m,
           (sqrt(n * m / (n + m)) + 0.12 + 0.11 / sqrt(n * m / (n + m))) * d AS lam FROM ks WHERE n > 0 AND m > 0
),
pv AS (
    SELECT feature, CASE WHEN lam < 0.2 THEN 1.0 ELSE least(greatest(2 * sum(pow(-1, k - 1) * exp(-2 * k * k * lam * lam)), 0.0), 1.0) END AS p
    FROM lam, range(1, 101) r(k) GROUP BY feature, lam
),
drift AS (
    SELECT names.feature, names.ord,
           CASE WHEN ks.n > 0 AND ks.m > 0 THEN ks.d END AS ks_stat,
           CASE WHEN ks.n > 0 AND ks.m > 0 THEN pv.p END AS p_value,
           coalesce(ks.n > 0 AND ks.m > 0 AND pv.p < 0.05, false) AS drift_flag,
           CAST(coalesce(ks.n, 0) AS BIGINT) AS n_ref, CAST(coalesce(ks.m, 0) AS BIGINT) AS n_cur
    FROM names LEFT JOIN ks ON names.feature = ks.feature LEFT JOIN pv ON names.feature = pv.feature
)
SELECT feature, ks_stat, p_value, drift_flag, n_ref, n_cur FROM drift ORDER BY ord
