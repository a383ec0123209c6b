-- Each segment's share of all distinct customers.
WITH t AS (SELECT count(DISTINCT customer_id)::HUGEINT AS total FROM dim_customer),
g AS (SELECT segment, count(DISTINCT customer_id)::HUGEINT AS n FROM dim_customer GROUP BY segment)
SELECT segment, n::BIGINT AS n_customers,
  CASE WHEN total = 0 THEN NULL ELSE (((2 * n * 10000 + total) // (2 * total))::DECIMAL(18,0) * 0.01)::DECIMAL(10,2) END AS share_pct
FROM g, t
