-- Values longer than their declared warehouse width.
WITH t AS (SELECT *, CASE WHEN length(postal_code) < 5 THEN lpad(postal_code, 5, '0') ELSE postal_code END AS pc FROM order_extract),
w(column_name, width) AS (VALUES ('order_id', 20), ('customer_id', 20), ('customer_name', 100), ('segment', 50),
  ('product_id', 20), ('product_name', 200), ('category', 50), ('sub_category', 50), ('region', 50), ('state', 50),
  ('city', 100), ('postal_code', 10), ('country', 50), ('ship_mode', 30)),
c AS (SELECT column_name, n FROM (
  SELECT count(*) FILTER (WHERE length(order_id) > 20) AS order_id,
         count(*) FILTER (WHERE length(customer_id) > 20) AS customer_id,
         count(*) FILTER (WHERE length(customer_name) > 100) AS customer_name,
         count(*) FILTER (WHERE length(segment) > 50) AS segment,
         count(*) FILTER (WHERE length(product_id) > 20) AS product_id,
         count(*) FILTER (WHERE length(product_name) > 200) AS product_name,
         count(*) FILTER (WHERE length(category) > 50) AS category,
         count(*) FILTER (WHERE length(sub_category) > 50) AS sub_category,
         count(*) FILTER (WHERE length(region) > 50) AS region,
         count(*) FILTER (WHERE length(state) > 50) AS state,
         count(*) FILTER (WHERE length(city) > 100) AS city,
         count(*) FILTER (WHERE length(pc) > 10) AS postal_code,
         count(*) FILTER (WHERE length(country) > 50) AS country,
         count(*) FILTER (WHERE length(ship_mode) > 30) AS ship_mode
  FROM t) UNPIVOT (n FOR column_name IN (order_id, customer_id, customer_name, segment, product_id, product_name,
     category, sub_category, region, state, city, postal_code, country, ship_mode)))
SELECT w.column_name, w.width::INTEGER AS width, c.n::BIGINT AS n_too_long, c.n = 0 AS passed
FROM w JOIN c USING (column_name)
