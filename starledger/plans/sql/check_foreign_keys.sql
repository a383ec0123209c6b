-- Fact rows whose key is null or matches no dimension row.
WITH o AS (
  SELECT 'date_id' AS column_name, 'dim_date' AS dim_table,
         count(*) FILTER (WHERE f.date_id IS NULL OR f.date_id NOT IN (SELECT date_id FROM dim_date WHERE date_id IS NOT NULL)) AS n
  FROM fact_sales f
  UNION ALL SELECT 'customer_id', 'dim_customer',
         count(*) FILTER (WHERE f.customer_id IS NULL OR f.customer_id NOT IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL))
  FROM fact_sales f
  UNION ALL SELECT 'product_id', 'dim_product',
         count(*) FILTER (WHERE f.product_id IS NULL OR f.product_id NOT IN (SELECT product_id FROM dim_product WHERE product_id IS NOT NULL))
  FROM fact_sales f
  UNION ALL SELECT 'region_id', 'dim_region',
         count(*) FILTER (WHERE f.region_id IS NULL OR f.region_id NOT IN (SELECT region_id FROM dim_region WHERE region_id IS NOT NULL))
  FROM fact_sales f)
SELECT column_name, dim_table, n::BIGINT AS n_orphans, n = 0 AS passed FROM o
