-- Customers of each segment and first year that are active in each year.
WITH active AS (SELECT DISTINCT c.segment, f.customer_id, d.year
  FROM fact_sales f JOIN dim_date d USING (date_id) JOIN dim_customer c USING (customer_id)),
begun AS (SELECT customer_id, min(year) AS first_year FROM active GROUP BY customer_id),
g AS (SELECT segment, first_year, year, count(DISTINCT customer_id) AS n FROM active JOIN begun USING (customer_id) GROUP BY ALL),
cohort AS (SELECT segment, first_year, n AS size FROM g WHERE year = first_year)
SELECT segment, first_year, year, n AS n_customers, (((2 * n * 10000 + size) // (2 * size))::DECIMAL(18,0) * 0.01)::DECIMAL(10,2) AS retention_pct
FROM g JOIN cohort USING (segment, first_year)
