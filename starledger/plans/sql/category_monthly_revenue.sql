-- Revenue per category and month.
SELECT p.category, d.year::INTEGER AS year, d.month::INTEGER AS month, round(sum(f.sales_amount), 2)::DECIMAL(22,2) AS ca
FROM fact_sales f JOIN dim_date d ON f.date_id = d.date_id JOIN dim_product p ON f.product_id = p.product_id
GROUP BY p.category, d.year, d.month ORDER BY p.category, year, month
