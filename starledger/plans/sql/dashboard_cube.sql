-- Dashboard figures for every choice of year, region, category and segment; null stands for all.
SELECT d.year, r.region, p.category, c.segment, sum(f.sales_amount)::DECIMAL(22,2) AS ca, sum(f.profit)::DECIMAL(22,2) AS marge,
  count(DISTINCT f.order_id) AS nb_commandes, count(DISTINCT f.customer_id) AS nb_clients, count(*) AS n_lines
FROM fact_sales f JOIN dim_date d USING (date_id) JOIN dim_region r USING (region_id)
  JOIN dim_product p USING (product_id) JOIN dim_customer c USING (customer_id)
GROUP BY CUBE (d.year, r.region, p.category, c.segment) HAVING count(*) > 0
