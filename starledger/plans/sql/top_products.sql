-- Ten best-selling product names.
SELECT p.product_name, round(sum(f.sales_amount), 2)::DECIMAL(22,2) AS ca
FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
GROUP BY p.product_name ORDER BY ca DESC, p.product_name LIMIT 10
