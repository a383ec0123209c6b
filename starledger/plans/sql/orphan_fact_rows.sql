-- Fact rows with a null or unmatched dimension key, flagged per key.
WITH f AS (
  SELECT sales_id, order_id,
    date_id IS NULL OR date_id NOT IN (SELECT date_id FROM dim_date WHERE date_id IS NOT NULL) AS bad_date,
    customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL) AS bad_customer,
    product_id IS NULL OR product_id NOT IN (SELECT product_id FROM dim_product WHERE product_id IS NOT NULL) AS bad_product,
    region_id IS NULL OR region_id NOT IN (SELECT region_id FROM dim_region WHERE region_id IS NOT NULL) AS bad_region
  FROM fact_sales)
SELECT sales_id::BIGINT AS sales_id, order_id, bad_date, bad_customer, bad_product, bad_region
FROM f WHERE bad_date OR bad_customer OR bad_product OR bad_region
