-- The eighteen integrity tests of the published star.
WITH dup(t, c, n) AS (
  SELECT 'dim_date', 'date_id', count(*) FROM (SELECT date_id FROM dim_date GROUP BY date_id HAVING count(*) > 1)
  UNION ALL SELECT 'dim_customer', 'customer_id', count(*) FROM (SELECT customer_id FROM dim_customer GROUP BY customer_id HAVING count(*) > 1)
  UNION ALL SELECT 'dim_product', 'product_id', count(*) FROM (SELECT product_id FROM dim_product GROUP BY product_id HAVING count(*) > 1)
  UNION ALL SELECT 'dim_region', 'region_id', count(*) FROM (SELECT region_id FROM dim_region GROUP BY region_id HAVING count(*) > 1)
  UNION ALL SELECT 'fact_sales', 'sales_id', count(*) FROM (SELECT sales_id FROM fact_sales GROUP BY sales_id HAVING count(*) > 1)),
orph(c, n) AS (
  SELECT 'date_id', count(*) FILTER (WHERE date_id IS NULL OR date_id NOT IN (SELECT date_id FROM dim_date WHERE date_id IS NOT NULL)) FROM fact_sales
  UNION ALL SELECT 'customer_id', count(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL)) FROM fact_sales
  UNION ALL SELECT 'product_id', count(*) FILTER (WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM dim_product WHERE product_id IS NOT NULL)) FROM fact_sales
  UNION ALL SELECT 'region_id', count(*) FILTER (WHERE region_id IS NULL OR region_id NOT IN (SELECT region_id FROM dim_region WHERE region_id IS NOT NULL)) FROM fact_sales),
rules AS (
  SELECT count(*) FILTER (WHERE quantity <= 0) AS q, count(*) FILTER (WHERE sales_amount < 0) AS s,
         count(*) FILTER (WHERE order_id IS NULL OR date_id IS NULL OR customer_id IS NULL OR product_id IS NULL
                          OR region_id IS NULL OR sales_amount IS NULL OR quantity IS NULL) AS r,
         count(*) AS n, count(DISTINCT order_id) AS o
  FROM fact_sales),
rows_(test, table_name, column_name, violations) AS (
  SELECT 'pk_unique', t, c, n FROM dup
  UNION ALL SELECT 'business_key_unique', t, c, n FROM dup WHERE t IN ('dim_customer', 'dim_product')
  UNION ALL SELECT 'fk_orphans', 'fact_sales', c, n FROM orph
  UNION ALL SELECT 'fk_orphans_named', 'fact_sales', c, n FROM orph WHERE c IN ('customer_id', 'product_id')
  UNION ALL SELECT 'quantity_positive', 'fact_sales', 'quantity', q FROM rules
  UNION ALL SELECT 'sales_not_negative', 'fact_sales', 'sales_amount', s FROM rules
  UNION ALL SELECT 'required_not_null', 'fact_sales', '*', r FROM rules
  UNION ALL SELECT 'row_count', 'fact_sales', '*', abs(n - (SELECT count(*) FROM order_extract)) FROM rules
  UNION ALL SELECT 'lines_per_order', 'fact_sales', '*',
    CASE WHEN o > 0 AND 2 * n >= 3 * o AND 2 * n <= 5 * o THEN 0 ELSE 1 END FROM rules)
SELECT test, table_name, column_name, violations::BIGINT AS violations, violations = 0 AS passed FROM rows_
