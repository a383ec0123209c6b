-- Every check on the raw extract in one scorecard.
WITH r AS (
  SELECT count(*) FILTER (WHERE order_id IS NULL) AS n_order_id,
         count(*) FILTER (WHERE order_date IS NULL) AS n_order_date,
         count(*) FILTER (WHERE customer_id IS NULL) AS n_customer_id,
         count(*) FILTER (WHERE product_id IS NULL) AS n_product_id,
         count(*) FILTER (WHERE region IS NULL) AS n_region,
         count(*) FILTER (WHERE sales IS NULL) AS n_sales,
         count(*) FILTER (WHERE quantity IS NULL) AS n_quantity,
         count(*) FILTER (WHERE quantity <= 0) AS q,
         count(*) FILTER (WHERE sales::DECIMAL(18,6) < 0) AS s,
         count(*) FILTER (WHERE postal_code IS NOT NULL AND
            length(CASE WHEN length(postal_code) < 5 THEN lpad(postal_code, 5, '0') ELSE postal_code END) <> 5) AS pl,
         count(*) FILTER (WHERE try_strptime(ship_date, '%m/%d/%Y') < try_strptime(order_date, '%m/%d/%Y')) AS sb,
         count(*) FILTER (WHERE discount::DECIMAL(18,6) < 0 OR discount::DECIMAL(18,6) > 1) AS dr,
         count(*) AS n
  FROM order_extract),
d AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM order_extract)),
cc AS (SELECT count(*) AS n FROM (SELECT customer_id FROM order_extract WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL
       GROUP BY customer_id HAVING count(DISTINCT customer_name) > 1)),
pc AS (SELECT count(*) AS n FROM (SELECT product_id FROM order_extract WHERE product_id IS NOT NULL AND product_name IS NOT NULL
       GROUP BY product_id HAVING count(DISTINCT product_name) > 1)),
rows_(check_, column_name, severity, violations) AS (
  SELECT 'required_not_null', 'order_id', 'gate', n_order_id FROM r
  UNION ALL SELECT 'required_not_null', 'order_date', 'gate', n_order_date FROM r
  UNION ALL SELECT 'required_not_null', 'customer_id', 'gate', n_customer_id FROM r
  UNION ALL SELECT 'required_not_null', 'product_id', 'gate', n_product_id FROM r
  UNION ALL SELECT 'required_not_null', 'region', 'gate', n_region FROM r
  UNION ALL SELECT 'required_not_null', 'sales', 'gate', n_sales FROM r
  UNION ALL SELECT 'required_not_null', 'quantity', 'gate', n_quantity FROM r
  UNION ALL SELECT 'quantity_positive', 'quantity', 'gate', q FROM r
  UNION ALL SELECT 'sales_not_negative', 'sales', 'gate', s FROM r
  UNION ALL SELECT 'postal_length', 'postal_code', 'gate', pl FROM r
  UNION ALL SELECT 'ship_before_order', 'ship_date', 'report', sb FROM r
  UNION ALL SELECT 'discount_range', 'discount', 'report', dr FROM r
  UNION ALL SELECT 'duplicate_lines', '*', 'report', r.n - d.n FROM r, d
  UNION ALL SELECT 'customer_name_conflicts', 'customer_name', 'report', n FROM cc
  UNION ALL SELECT 'product_name_conflicts', 'product_name', 'report', n FROM pc)
SELECT check_ AS "check", column_name, severity, violations::BIGINT AS violations, violations = 0 AS passed FROM rows_
