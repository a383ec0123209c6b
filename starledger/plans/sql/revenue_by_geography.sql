-- Revenue, profit and distinct orders per region, state and city.
SELECT r.region, r.state, r.city, round(sum(f.sales_amount), 2)::DECIMAL(22,2) AS ca,
       round(sum(f.profit), 2)::DECIMAL(22,2) AS marge, count(DISTINCT f.order_id)::BIGINT AS nb_commandes
FROM fact_sales f JOIN dim_region r ON f.region_id = r.region_id GROUP BY r.region, r.state, r.city
