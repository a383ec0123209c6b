-- Nulls in each required column of the extract.
SELECT column_name, n_null::BIGINT AS n_null, n_null = 0 AS passed FROM (
  SELECT count(*) FILTER (WHERE order_id IS NULL) AS order_id,
         count(*) FILTER (WHERE order_date IS NULL) AS order_date,
         count(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
         count(*) FILTER (WHERE product_id IS NULL) AS product_id,
         count(*) FILTER (WHERE region IS NULL) AS region,
         count(*) FILTER (WHERE sales IS NULL) AS sales,
         count(*) FILTER (WHERE quantity IS NULL) AS quantity
  FROM order_extract
) UNPIVOT (n_null FOR column_name IN (order_id, order_date, customer_id, product_id, region, sales, quantity))
