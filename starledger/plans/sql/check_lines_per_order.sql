-- Rows per distinct order and whether the ratio lies in [1.5, 2.5].
WITH c AS (SELECT count(*)::HUGEINT AS n, count(DISTINCT order_id)::HUGEINT AS o FROM fact_sales)
SELECT n::BIGINT AS n_lines, o::BIGINT AS n_orders,
  CASE WHEN o = 0 THEN NULL ELSE (((2 * n * 10000 + o) // (2 * o))::DECIMAL(18,0) * 0.0001)::DECIMAL(20,4) END AS ratio,
  coalesce(o > 0 AND 2 * n >= 3 * o AND 2 * n <= 5 * o, false) AS passed
FROM c
