-- Growth of each year's total against the previous year present.
WITH m AS (
  SELECT d.year, sum(f.sales_amount) AS ca FROM fact_sales f JOIN dim_date d ON f.date_id = d.date_id GROUP BY d.year),
w AS (SELECT year, ca, (ca * 100)::HUGEINT AS c, (lag(ca) OVER (ORDER BY year) * 100)::HUGEINT AS p FROM m)
SELECT year::INTEGER AS year, round(ca, 2)::DECIMAL(22,2) AS ca,
  CASE WHEN p IS NULL OR p = 0 THEN NULL
       ELSE ((sign(c - p) * sign(p) * ((2 * abs(c - p) * 10000 + abs(p)) // (2 * abs(p))))::DECIMAL(18,0) * 0.01)::DECIMAL(38,2) END AS croissance_yoy_pct
FROM w ORDER BY year
