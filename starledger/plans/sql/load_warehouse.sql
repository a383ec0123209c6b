-- The 29 gates of a load of the extract, computed from the extract alone.
WITH l AS (
  SELECT *, try_strptime(order_date, '%m/%d/%Y')::DATE AS d,
         CASE WHEN length(postal_code) < 5 THEN lpad(postal_code, 5, '0') ELSE postal_code END AS pc
  FROM order_extract),
dd AS (SELECT d, row_number() OVER (ORDER BY min(row_id)) AS date_id FROM l WHERE d IS NOT NULL GROUP BY d),
dr AS (SELECT region, state, city, pc, country, row_number() OVER (ORDER BY min(row_id)) AS region_id
       FROM l GROUP BY region, state, city, pc, country),
cust AS (SELECT DISTINCT customer_id, customer_name, segment FROM l),
prod AS (SELECT DISTINCT product_id FROM l),
f AS (
  SELECT l.*, dd.date_id, dr.region_id FROM l
  LEFT JOIN dd ON dd.d = l.d
  LEFT JOIN dr ON dr.region IS NOT DISTINCT FROM l.region AND dr.state IS NOT DISTINCT FROM l.state
              AND dr.city IS NOT DISTINCT FROM l.city AND dr.pc IS NOT DISTINCT FROM l.pc),
shared_customer AS (SELECT coalesce(sum(n), 0) AS n, count(*) AS k FROM (
  SELECT count(*) AS n FROM cust GROUP BY customer_id HAVING count(*) > 1)),
rows_(check_, table_name, column_name, violations) AS (
  SELECT 'required_not_null', 'order_extract', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM l
  UNION ALL SELECT 'required_not_null', 'order_extract', 'order_date', count(*) FILTER (WHERE d IS NULL) FROM l
  UNION ALL SELECT 'required_not_null', 'order_extract', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM l
  UNION ALL SELECT 'required_not_null', 'order_extract', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM l
  UNION ALL SELECT 'required_not_null', 'order_extract', 'region', count(*) FILTER (WHERE region IS NULL) FROM l
  UNION ALL SELECT 'required_not_null', 'order_extract', 'sales', count(*) FILTER (WHERE sales IS NULL) FROM l
  UNION ALL SELECT 'required_not_null', 'order_extract', 'quantity', count(*) FILTER (WHERE quantity IS NULL) FROM l
  UNION ALL SELECT 'business_key', 'dim_customer', 'customer_id', n FROM shared_customer
  UNION ALL SELECT 'business_key', 'dim_product', 'product_id', 0
  UNION ALL SELECT 'lookup', 'fact_sales', 'date_id', count(*) FILTER (WHERE date_id IS NULL) FROM f
  UNION ALL SELECT 'lookup', 'fact_sales', 'region_id', count(*) FILTER (WHERE region_id IS NULL) FROM f
  UNION ALL SELECT 'quantity_positive', 'fact_sales', 'quantity', count(*) FILTER (WHERE quantity <= 0) FROM f
  UNION ALL SELECT 'sales_not_negative', 'fact_sales', 'sales_amount', count(*) FILTER (WHERE sales::DECIMAL(18,6) < 0) FROM l
  UNION ALL SELECT 'row_count', 'fact_sales', '*', abs((SELECT count(*) FROM f) - (SELECT count(*) FROM l))
  UNION ALL SELECT 'unique_key', 'dim_date', 'date_id', 0
  UNION ALL SELECT 'unique_key', 'dim_date', 'full_date', 0
  UNION ALL SELECT 'unique_key', 'dim_customer', 'customer_id', k FROM shared_customer
  UNION ALL SELECT 'unique_key', 'dim_product', 'product_id', 0
  UNION ALL SELECT 'unique_key', 'dim_region', 'region_id', 0
  UNION ALL SELECT 'unique_key', 'fact_sales', 'sales_id', 0
  UNION ALL SELECT 'foreign_key', 'fact_sales', 'date_id', count(*) FILTER (WHERE date_id IS NULL) FROM f
  UNION ALL SELECT 'foreign_key', 'fact_sales', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM f
  UNION ALL SELECT 'foreign_key', 'fact_sales', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM f
  UNION ALL SELECT 'foreign_key', 'fact_sales', 'region_id', count(*) FILTER (WHERE region_id IS NULL) FROM f
  UNION ALL SELECT 'not_null', 'dim_date', '*', 0
  UNION ALL SELECT 'not_null', 'dim_customer', '*', count(*) FROM cust WHERE customer_id IS NULL OR customer_name IS NULL OR segment IS NULL
  UNION ALL SELECT 'not_null', 'dim_product', '*', count(*) FROM (SELECT product_id, arg_min((product_name, category, sub_category), row_id) AS p FROM l GROUP BY product_id)
    WHERE product_id IS NULL OR p[1] IS NULL OR p[2] IS NULL OR p[3] IS NULL
  UNION ALL SELECT 'not_null', 'dim_region', '*', count(*) FROM dr WHERE region IS NULL OR state IS NULL OR city IS NULL OR country IS NULL
  UNION ALL SELECT 'not_null', 'fact_sales', '*', count(*) FROM f WHERE order_id IS NULL OR date_id IS NULL OR customer_id IS NULL OR product_id IS NULL OR region_id IS NULL
    OR sales IS NULL OR quantity IS NULL OR profit IS NULL)
SELECT check_ AS "check", table_name, column_name, violations::BIGINT AS violations, violations = 0 AS passed FROM rows_
