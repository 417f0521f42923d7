-- Latest raw bar start per series plus the bar length.
SELECT symbol, "interval",
       max("timestamp") + CASE "interval" WHEN '1h' THEN INTERVAL 1 HOUR WHEN '5m' THEN INTERVAL 5 MINUTE
                                         WHEN '1m' THEN INTERVAL 1 MINUTE END AS timestamp_next
FROM bars GROUP BY symbol, "interval"
