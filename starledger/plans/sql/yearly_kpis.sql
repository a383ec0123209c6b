-- Revenue, profit, margin rate, distinct orders and lines per year.
WITH g AS (
  SELECT d.year, sum(f.sales_amount) AS ca, sum(f.profit) AS marge, count(DISTINCT f.order_id) AS o, count(*) AS n
  FROM fact_sales f JOIN dim_date d ON f.date_id = d.date_id GROUP BY d.year),
h AS (SELECT *, (marge * 100)::HUGEINT AS m, (ca * 100)::HUGEINT AS c FROM g)
SELECT year::INTEGER AS year, round(ca, 2)::DECIMAL(22,2) AS ca, round(marge, 2)::DECIMAL(22,2) AS marge,
  CASE WHEN c = 0 OR m IS NULL THEN NULL
       ELSE ((sign(m) * sign(c) * ((2 * abs(m) * 10000 + abs(c)) // (2 * abs(c))))::DECIMAL(18,0) * 0.01)::DECIMAL(38,2) END AS margin_pct,
  o::BIGINT AS nb_commandes, n::BIGINT AS n_lines
FROM h ORDER BY year
