-- Trailing mean of three monthly totals (rows), exact then rounded.
WITH m AS (
  SELECT d.year, d.month, sum(f.sales_amount) AS ca FROM fact_sales f JOIN dim_date d ON f.date_id = d.date_id
  GROUP BY d.year, d.month),
w AS (SELECT year, month, ca,
        (sum(ca) OVER (ORDER BY year, month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) * 100)::HUGEINT AS s,
        count(ca) OVER (ORDER BY year, month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)::HUGEINT AS n
      FROM m)
SELECT year::INTEGER AS year, month::INTEGER AS month, round(ca, 2)::DECIMAL(22,2) AS ca,
  ((sign(s) * ((2 * abs(s) + n) // (2 * n)))::DECIMAL(18,0) * 0.01)::DECIMAL(26,2) AS moyenne_mobile_3mois
FROM w ORDER BY year, month
