-- Customers active in each month or one of the 11 before it, per segment, with those gained and lapsed since the month before.
WITH b AS (SELECT DISTINCT segment, customer_id, year * 12 + month - 1 AS mo FROM fact_sales JOIN dim_date USING (date_id) JOIN dim_customer USING (customer_id)),
m AS (SELECT unnest(range((SELECT min(mo) FROM b), (SELECT max(mo) FROM b) + 1)) AS mo),
active AS (SELECT DISTINCT b.segment, b.customer_id, m.mo FROM b JOIN m ON b.mo BETWEEN m.mo - 11 AND m.mo),
grid AS (SELECT segment, mo FROM (SELECT DISTINCT segment FROM b), m)
SELECT segment, (mo // 12)::INT AS year, (mo % 12 + 1)::INT AS month,
  (SELECT count(*) FROM active a WHERE a.segment = g.segment AND a.mo = g.mo) AS n_active,
  (SELECT count(*) FROM active a WHERE a.segment = g.segment AND a.mo = g.mo AND (a.customer_id, g.mo - 1) NOT IN (SELECT (customer_id, mo) FROM active)) AS n_gained,
  (SELECT count(*) FROM active a WHERE a.segment = g.segment AND a.mo = g.mo - 1 AND (a.customer_id, g.mo) NOT IN (SELECT (customer_id, mo) FROM active)) AS n_lapsed
FROM grid g
