-- Loss-making lines and their share of lines and revenue, exact, to one decimal.
WITH a AS (
  SELECT count(*)::HUGEINT AS n,
         count(*) FILTER (WHERE profit::DECIMAL(18,6) < 0)::HUGEINT AS nl,
         (coalesce(sum(sales::DECIMAL(18,6)) FILTER (WHERE profit::DECIMAL(18,6) < 0), 0) * 1000000)::HUGEINT AS ls,
         (sum(sales::DECIMAL(18,6)) * 1000000)::HUGEINT AS s
  FROM order_extract)
SELECT n::BIGINT AS n_lines, nl::BIGINT AS n_loss_lines,
  CASE WHEN n = 0 THEN NULL ELSE (((2 * nl * 1000 + n) // (2 * n))::DECIMAL(18,0) * 0.1)::DECIMAL(10,1) END AS loss_line_pct,
  CASE WHEN s IS NULL OR s = 0 THEN NULL
       ELSE ((sign(ls) * sign(s) * ((2 * abs(ls) * 1000 + abs(s)) // (2 * abs(s))))::DECIMAL(18,0) * 0.1)::DECIMAL(10,1) END AS loss_revenue_pct
FROM a
