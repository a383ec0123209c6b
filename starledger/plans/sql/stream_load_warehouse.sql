-- Every line that the star can hold, with the attributes of its customer's and its product's first such line.
WITH l AS (SELECT *, try_strptime(order_date, '%m/%d/%Y')::DATE AS day, CASE WHEN length(postal_code) < 5 THEN lpad(postal_code, 5, '0') ELSE postal_code END AS code FROM order_extract),
good AS (SELECT * FROM l WHERE day IS NOT NULL AND (ship_date IS NULL OR try_strptime(ship_date, '%m/%d/%Y') IS NOT NULL) AND (code IS NULL OR length(code) = 5) AND quantity > 0
  AND sales::DECIMAL(18,6) >= 0 AND profit IS NOT NULL AND order_id IS NOT NULL AND customer_id IS NOT NULL AND customer_name IS NOT NULL AND segment IS NOT NULL AND country IS NOT NULL AND city IS NOT NULL
  AND state IS NOT NULL AND region IS NOT NULL AND product_id IS NOT NULL AND category IS NOT NULL AND sub_category IS NOT NULL AND product_name IS NOT NULL),
c AS (SELECT customer_id, arg_min(struct_pack(n := customer_name, s := segment), row_id) AS c FROM good GROUP BY customer_id),
p AS (SELECT product_id, arg_min(struct_pack(n := product_name, c := category, s := sub_category), row_id) AS p FROM good GROUP BY product_id)
SELECT order_id, day AS full_date, customer_id, c.c.n AS customer_name, c.c.s AS segment, product_id, p.p.n AS product_name, p.p.c AS category, p.p.s AS sub_category,
  region, state, city, code AS postal_code, country, ship_mode, round(sales::DECIMAL(18,6), 2)::DECIMAL(12,2) AS sales_amount, quantity,
  round(discount::DECIMAL(18,6), 2)::DECIMAL(5,2) AS discount, round(profit::DECIMAL(18,6), 2)::DECIMAL(12,2) AS profit
FROM good JOIN c USING (customer_id) JOIN p USING (product_id)
