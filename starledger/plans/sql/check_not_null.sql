-- Rows with a null in a column declared NOT NULL.
WITH t AS (
  SELECT 'dim_date' AS table_name, count(*) FILTER (WHERE date_id IS NULL OR full_date IS NULL OR year IS NULL OR quarter IS NULL
    OR month IS NULL OR month_name IS NULL OR day IS NULL OR day_of_week IS NULL OR is_weekend IS NULL) AS n FROM dim_date
  UNION ALL SELECT 'dim_customer', count(*) FILTER (WHERE customer_id IS NULL OR customer_name IS NULL OR segment IS NULL) FROM dim_customer
  UNION ALL SELECT 'dim_product', count(*) FILTER (WHERE product_id IS NULL OR product_name IS NULL OR category IS NULL
    OR sub_category IS NULL) FROM dim_product
  UNION ALL SELECT 'dim_region', count(*) FILTER (WHERE region_id IS NULL OR region IS NULL OR state IS NULL OR city IS NULL
    OR country IS NULL) FROM dim_region
  UNION ALL SELECT 'fact_sales', count(*) FILTER (WHERE sales_id IS NULL OR order_id IS NULL OR date_id IS NULL OR customer_id IS NULL
    OR product_id IS NULL OR region_id IS NULL OR sales_amount IS NULL OR quantity IS NULL OR profit IS NULL) FROM fact_sales)
SELECT table_name, n::BIGINT AS n_rows_with_null, n = 0 AS passed FROM t
