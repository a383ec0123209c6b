-- Month-over-month growth against the previous month with sales.
WITH m AS (
  SELECT d.year, d.month, sum(f.sales_amount) AS ca FROM fact_sales f JOIN dim_date d ON f.date_id = d.date_id
  GROUP BY d.year, d.month),
w AS (SELECT year, month, ca, (ca * 100)::HUGEINT AS c, (lag(ca) OVER (ORDER BY year, month) * 100)::HUGEINT AS p FROM m)
SELECT year::INTEGER AS year, month::INTEGER AS month, round(ca, 2)::DECIMAL(22,2) AS ca,
  CASE WHEN p IS NULL OR p = 0 THEN NULL
       ELSE ((sign(c - p) * sign(p) * ((2 * abs(c - p) * 10000 + abs(p)) // (2 * abs(p))))::DECIMAL(18,0) * 0.01)::DECIMAL(38,2) END AS croissance_mom_pct
FROM w ORDER BY year, month
