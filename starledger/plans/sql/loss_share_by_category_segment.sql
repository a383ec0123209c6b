-- Loss-making lines and their share of revenue per category and segment.
WITH g AS (
  SELECT p.category, c.segment, count(*) AS n, count(*) FILTER (WHERE f.profit < 0) AS nl,
         (coalesce(sum(f.sales_amount) FILTER (WHERE f.profit < 0), 0) * 100)::HUGEINT AS ls,
         (sum(f.sales_amount) * 100)::HUGEINT AS s
  FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id JOIN dim_customer c ON f.customer_id = c.customer_id
  GROUP BY p.category, c.segment)
SELECT category, segment, n::BIGINT AS n_lines, nl::BIGINT AS n_loss_lines,
  CASE WHEN s = 0 THEN NULL
       ELSE ((sign(ls) * sign(s) * ((2 * abs(ls) * 1000 + abs(s)) // (2 * abs(s))))::DECIMAL(18,0) * 0.1)::DECIMAL(10,1) END AS loss_revenue_pct
FROM g
