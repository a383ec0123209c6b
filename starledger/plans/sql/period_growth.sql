-- Revenue growth between the first and last years with sales.
WITH y AS (SELECT d.year, sum(f.sales_amount) AS ca FROM fact_sales f JOIN dim_date d ON f.date_id = d.date_id GROUP BY d.year),
b AS (SELECT min(year) AS fy, max(year) AS ly FROM y),
v AS (SELECT b.fy, b.ly, (SELECT ca FROM y WHERE y.year = b.fy) AS cf, (SELECT ca FROM y WHERE y.year = b.ly) AS cl FROM b)
SELECT fy::INTEGER AS first_year, ly::INTEGER AS last_year, round(cf, 2)::DECIMAL(22,2) AS ca_first,
  round(cl, 2)::DECIMAL(22,2) AS ca_last,
  CASE WHEN cf IS NULL OR cf = 0 OR cl IS NULL THEN NULL
       ELSE ((sign((cl - cf) * 100) * sign(cf) * ((2 * abs(((cl - cf) * 100)::HUGEINT) * 10000 + abs((cf * 100)::HUGEINT))
             // (2 * abs((cf * 100)::HUGEINT))))::DECIMAL(18,0) * 0.01)::DECIMAL(38,2) END AS growth_pct
FROM v
