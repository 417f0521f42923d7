-- The first ten distinct cleaned symbols of the weights file in file order.
SELECT CAST(row_number() OVER (ORDER BY first_line, symbol) AS INTEGER) AS position, symbol
FROM (SELECT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol, min(line_no) AS first_line FROM weights GROUP BY 1 ORDER BY 2, 1 LIMIT 10)
