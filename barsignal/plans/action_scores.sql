-- Sentiment score of each logged action as written.
SELECT prediction_id, action, CAST(CASE action WHEN 'strong_sell' THEN -2 WHEN 'sell' THEN -1 WHEN 'hold' THEN 0 WHEN 'buy' THEN 1 WHEN 'strong_buy' THEN 2 ELSE 0 END AS INTEGER) AS score FROM prediction_log
