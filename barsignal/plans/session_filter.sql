-- Raw bars whose start lies in the New York session by local minute, repeats kept.
SELECT symbol, "interval", "timestamp", open, high, low, close, volume, ingested_at
FROM bars
WHERE hour(timezone('America/New_York', "timestamp")) * 60
      + minute(timezone('America/New_York', "timestamp")) BETWEEN 570 AND 960
