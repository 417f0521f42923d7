-- Bar keys delivered more than once and how their copies differ.
SELECT symbol, "interval", "timestamp", count(*) AS copies,
       count(DISTINCT {'o': open, 'h': high, 'l': low, 'c': close, 'v': volume}) AS distinct_versions,
       min(ingested_at) AS first_seen, max(ingested_at) AS last_seen
FROM bars GROUP BY symbol, "interval", "timestamp" HAVING count(*) > 1
