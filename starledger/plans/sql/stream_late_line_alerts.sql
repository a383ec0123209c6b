-- Months whose revenue changed after a line of a later month had arrived.
WITH lines AS (SELECT row_id, try_strptime(order_date, '%m/%d/%Y') AS d, coalesce(round(sales::DECIMAL(18,6), 2), 0) AS c FROM order_extract),
dated AS (SELECT *, year(d) * 12 + month(d) AS m FROM lines WHERE d IS NOT NULL),
marked AS (SELECT *, coalesce(max(m) OVER (ORDER BY row_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > m, false) AS late FROM dated)
SELECT year(d)::INTEGER AS year, month(d)::INTEGER AS month, coalesce(sum(c) FILTER (NOT late), 0)::DECIMAL(28,2) AS ca_reported,
  coalesce(sum(c) FILTER (late), 0)::DECIMAL(28,2) AS ca_change, count(*) FILTER (late) AS n_late_lines
FROM marked GROUP BY ALL HAVING coalesce(sum(c) FILTER (late), 0) <> 0
