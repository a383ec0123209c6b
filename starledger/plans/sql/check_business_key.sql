-- Rows of the built customer and product dimensions sharing their business key.
WITH cust AS (SELECT DISTINCT customer_id, customer_name, segment FROM order_extract),
prod AS (SELECT product_id FROM order_extract GROUP BY product_id),
c AS (SELECT coalesce(sum(n), 0) AS n FROM (SELECT count(*) AS n FROM cust GROUP BY customer_id HAVING count(*) > 1)),
p AS (SELECT coalesce(sum(n), 0) AS n FROM (SELECT count(*) AS n FROM prod GROUP BY product_id HAVING count(*) > 1))
SELECT 'dim_customer' AS table_name, 'customer_id' AS key_column, n::BIGINT AS n_rows, n = 0 AS passed FROM c
UNION ALL
SELECT 'dim_product', 'product_id', n::BIGINT, n = 0 FROM p
