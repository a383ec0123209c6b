-- Revenue per calendar month pooled over all years, with its share of the total.
WITH g AS (
  SELECT d.month, sum(f.sales_amount) AS ca, count(DISTINCT d.year) AS ny
  FROM fact_sales f JOIN dim_date d ON f.date_id = d.date_id GROUP BY d.month),
t AS (SELECT (sum(ca) * 100)::HUGEINT AS total FROM g)
SELECT month::INTEGER AS month, strftime(make_date(2000, month::INTEGER, 1), '%B') AS month_name,
  round(ca, 2)::DECIMAL(22,2) AS ca,
  CASE WHEN total = 0 THEN NULL
       ELSE ((sign((ca * 100)::HUGEINT) * sign(total) * ((2 * abs((ca * 100)::HUGEINT) * 10000 + abs(total)) // (2 * abs(total))))::DECIMAL(18,0) * 0.01)::DECIMAL(10,2) END AS share_pct,
  ny::BIGINT AS n_years
FROM g, t ORDER BY month
