-- Ids with two or more distinct non-null names.
SELECT 'customer_id' AS key_column, 'customer_name' AS attribute, count(*)::BIGINT AS n_keys FROM (
  SELECT customer_id FROM order_extract WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL
  GROUP BY customer_id HAVING count(DISTINCT customer_name) > 1)
UNION ALL
SELECT 'product_id', 'product_name', count(*)::BIGINT FROM (
  SELECT product_id FROM order_extract WHERE product_id IS NOT NULL AND product_name IS NOT NULL
  GROUP BY product_id HAVING count(DISTINCT product_name) > 1)
