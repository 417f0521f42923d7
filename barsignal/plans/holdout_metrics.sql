-- Macro F1 and accuracy of logged predictions per scorer version.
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
fr AS (
    SELECT symbol, "timestamp",
           (lead(close) OVER (PARTITION BY symbol, "interval" ORDER BY "timestamp") - close) / nullif(close, 0) AS r_next
    FROM clean_ok WHERE "interval" = '1h'
),
lab AS (SELECT symbol, "timestamp", CASE WHEN r_next <= -0.003 THEN 'strong_sell' WHEN r_next <= -0.001 THEN 'sell'
                WHEN r_next <= 0.001 THEN 'hold' WHEN r_next <= 0.003 THEN 'buy' ELSE 'strong_buy' END AS label FROM fr WHERE r_next IS NOT NULL),
kept AS (
    SELECT model_version, symbol, bar_time, p.action AS action
    FROM (
        SELECT model_version, symbol, bar_time,
               arg_max({'action': lower(regexp_replace(action, '^\s+|\s+$', '', 'g'))}, (scored_at, prediction_id)) AS p
        FROM prediction_log GROUP BY model_version, symbol, bar_time
    )
),
pairs AS (
    SELECT k.model_version, k.symbol, k.bar_time, l.label, k.action AS prediction
    FROM kept k JOIN lab l ON k.symbol = l.symbol AND k.bar_time = l."timestamp" WHERE k.action IS NOT NULL
),
conf AS (SELECT model_version, label, prediction, count(*) AS n FROM pairs GROUP BY ALL),
cls AS (
    SELECT model_version, label AS name FROM conf UNION SELECT model_version, prediction FROM conf
),
pc AS (
    SELECT c.model_version, c.name,
           coalesce((SELECT sum(n) FROM conf x WHERE x.label = c.name AND x.prediction = c.name AND x.model_version = c.model_version), 0) AS tp,
           coalesce((SELECT sum(n) FROM conf x WHERE x.prediction = c.name AND x.model_version = c.model_version), 0) AS predicted,
           coalesce((SELECT sum(n) FROM conf x WHERE x.label = c.name AND x.model_version = c.model_version), 0) AS support
    FROM cls c
),
m AS (
    SELECT c.model_version, name, support, tp,
           CASE WHEN predicted > 0 THEN tp / predicted ELSE 0.0 END AS precision,
           CASE WHEN support > 0 THEN tp / support ELSE 0.0 END AS recall
    FROM pc c
),
m2 AS (
    SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1 FROM m
)
SELECT model_version, CAST(sum(support) AS BIGINT) AS n, sum(tp) / sum(support) AS acc, avg(f1) AS f1_macro FROM m2 GROUP BY model_version
