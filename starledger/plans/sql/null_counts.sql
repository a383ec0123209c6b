-- Nulls per column of the raw extract.
SELECT column_name, n_null::BIGINT AS n_null FROM (
  SELECT
    count(*) FILTER (WHERE row_id IS NULL) AS row_id,
    count(*) FILTER (WHERE order_id IS NULL) AS order_id,
    count(*) FILTER (WHERE order_date IS NULL) AS order_date,
    count(*) FILTER (WHERE ship_date IS NULL) AS ship_date,
    count(*) FILTER (WHERE ship_mode IS NULL) AS ship_mode,
    count(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
    count(*) FILTER (WHERE customer_name IS NULL) AS customer_name,
    count(*) FILTER (WHERE segment IS NULL) AS segment,
    count(*) FILTER (WHERE country IS NULL) AS country,
    count(*) FILTER (WHERE city IS NULL) AS city,
    count(*) FILTER (WHERE state IS NULL) AS state,
    count(*) FILTER (WHERE postal_code IS NULL) AS postal_code,
    count(*) FILTER (WHERE region IS NULL) AS region,
    count(*) FILTER (WHERE product_id IS NULL) AS product_id,
    count(*) FILTER (WHERE category IS NULL) AS category,
    count(*) FILTER (WHERE sub_category IS NULL) AS sub_category,
    count(*) FILTER (WHERE product_name IS NULL) AS product_name,
    count(*) FILTER (WHERE sales IS NULL) AS sales,
    count(*) FILTER (WHERE quantity IS NULL) AS quantity,
    count(*) FILTER (WHERE discount IS NULL) AS discount,
    count(*) FILTER (WHERE profit IS NULL) AS profit
  FROM order_extract
) UNPIVOT (n_null FOR column_name IN (row_id, order_id, order_date, ship_date, ship_mode, customer_id,
  customer_name, segment, country, city, state, postal_code, region, product_id, category, sub_category,
  product_name, sales, quantity, discount, profit))
ORDER BY n_null DESC, column_name
