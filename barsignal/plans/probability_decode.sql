-- Decoded action and confidence of each logged probability map, repeats kept.
WITH p AS (
    SELECT row_number() OVER () AS rid, prediction_id, action, probabilities FROM prediction_log WHERE probabilities IS NOT NULL
),
e AS (SELECT rid, unnest(map_keys(probabilities)) AS k, unnest(map_values(probabilities)) AS v FROM p),
m AS (SELECT rid, max(v) AS mx FROM e GROUP BY rid),
d AS (SELECT e.rid, min(e.k) AS decoded, max(m.mx) AS max_prob FROM e JOIN m ON e.rid = m.rid AND e.v = m.mx GROUP BY e.rid)
SELECT p.prediction_id, d.decoded, d.max_prob, coalesce(lower(regexp_replace(p.action, '^\s+|\s+$', '', 'g')) = d.decoded, false) AS agrees
FROM p JOIN d ON p.rid = d.rid
