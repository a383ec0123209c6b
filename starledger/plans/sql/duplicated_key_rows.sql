-- Every dimension row whose key value is shared with another row.
SELECT 'dim_date' AS table_name, CAST(date_id AS VARCHAR) AS key_value, count(*) OVER (PARTITION BY date_id)::BIGINT AS n_copies,
       CAST(full_date AS VARCHAR) AS label FROM dim_date QUALIFY n_copies > 1
UNION ALL
SELECT 'dim_customer', customer_id, count(*) OVER (PARTITION BY customer_id), customer_name FROM dim_customer QUALIFY count(*) OVER (PARTITION BY customer_id) > 1
UNION ALL
SELECT 'dim_product', product_id, count(*) OVER (PARTITION BY product_id), product_name FROM dim_product QUALIFY count(*) OVER (PARTITION BY product_id) > 1
UNION ALL
SELECT 'dim_region', CAST(region_id AS VARCHAR), count(*) OVER (PARTITION BY region_id), city FROM dim_region QUALIFY count(*) OVER (PARTITION BY region_id) > 1
