-- Revenue and profit per region and category.
SELECT r.region, p.category, round(sum(f.sales_amount), 2)::DECIMAL(22,2) AS ca,
       round(sum(f.profit), 2)::DECIMAL(22,2) AS marge
FROM fact_sales f JOIN dim_region r ON f.region_id = r.region_id JOIN dim_product p ON f.product_id = p.product_id
GROUP BY r.region, p.category ORDER BY ca DESC, r.region, p.category
