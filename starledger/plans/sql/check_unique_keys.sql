-- Key values present in more than one row, per primary key and the calendar date.
SELECT table_name, column_name, n_duplicated_keys, n_duplicated_keys = 0 AS passed FROM (
SELECT 'dim_date' AS table_name, 'date_id' AS column_name, count(*)::BIGINT AS n_duplicated_keys FROM (SELECT date_id FROM dim_date GROUP BY date_id HAVING count(*) > 1)
UNION ALL SELECT 'dim_date', 'full_date', count(*) FROM (SELECT full_date FROM dim_date GROUP BY full_date HAVING count(*) > 1)
UNION ALL SELECT 'dim_customer', 'customer_id', count(*) FROM (SELECT customer_id FROM dim_customer GROUP BY customer_id HAVING count(*) > 1)
UNION ALL SELECT 'dim_product', 'product_id', count(*) FROM (SELECT product_id FROM dim_product GROUP BY product_id HAVING count(*) > 1)
UNION ALL SELECT 'dim_region', 'region_id', count(*) FROM (SELECT region_id FROM dim_region GROUP BY region_id HAVING count(*) > 1)
UNION ALL SELECT 'fact_sales', 'sales_id', count(*) FROM (SELECT sales_id FROM fact_sales GROUP BY sales_id HAVING count(*) > 1)
)
