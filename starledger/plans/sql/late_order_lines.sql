-- Lines whose order date is earlier than that of some line before them in file order.
WITH l AS (
  SELECT row_id, try_strptime(order_date, '%m/%d/%Y')::DATE AS d, round(sales::DECIMAL(18,6), 2) AS c
  FROM order_extract),
f AS (SELECT *, coalesce(d < max(d) OVER (ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS late FROM l),
g AS (
  SELECT year(d) AS y, month(d) AS m, count(*)::HUGEINT AS n, count(*) FILTER (WHERE late)::HUGEINT AS nl,
         coalesce(sum(c) FILTER (WHERE late), 0) AS lr
  FROM f WHERE d IS NOT NULL GROUP BY 1, 2)
SELECT y::INTEGER AS year, m::INTEGER AS month, n::BIGINT AS n_lines, nl::BIGINT AS n_late_lines,
  lr::DECIMAL(22,2) AS late_revenue,
  (((2 * nl * 10000 + n) // (2 * n))::DECIMAL(18,0) * 0.01)::DECIMAL(10,2) AS late_line_pct
FROM g ORDER BY year, month
