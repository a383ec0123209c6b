-- Mean revenue per line and per distinct order, exact then rounded once.
WITH g AS (
  SELECT c.segment, (sum(f.sales_amount) * 100)::HUGEINT AS s, count(*)::HUGEINT AS n,
         count(DISTINCT f.order_id)::HUGEINT AS o
  FROM fact_sales f JOIN dim_customer c ON f.customer_id = c.customer_id GROUP BY c.segment)
SELECT segment,
  CASE WHEN n = 0 THEN NULL ELSE ((sign(s) * ((2 * abs(s) + n) // (2 * n)))::DECIMAL(18,0) * 0.01)::DECIMAL(22,2) END AS panier_moyen,
  CASE WHEN o = 0 THEN NULL ELSE ((sign(s) * ((2 * abs(s) + o) // (2 * o)))::DECIMAL(18,0) * 0.01)::DECIMAL(22,2) END AS ca_moyen_par_commande
FROM g ORDER BY panier_moyen DESC, segment
