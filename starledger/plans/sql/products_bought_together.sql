-- Products that share orders, against what chance would give.
WITH items AS (SELECT DISTINCT order_id, product_id FROM fact_sales WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
sizes AS (SELECT product_id, count(*) AS n FROM items GROUP BY product_id),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_orders
  FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT product_a, product_b, n_orders, n_orders::DOUBLE * (SELECT count(DISTINCT order_id) FROM items) / (x.n::DOUBLE * y.n) AS lift
FROM pairs JOIN sizes x ON x.product_id = product_a JOIN sizes y ON y.product_id = product_b
