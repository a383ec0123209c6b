-- Periods in which a product id kept one name.
WITH lines AS (SELECT row_id, product_id, product_name, category, sub_category, try_strptime(order_date, '%m/%d/%Y')::DATE AS day FROM order_extract),
firsts AS (SELECT product_id, arg_min(struct_pack(c := category, s := sub_category), row_id) AS f FROM lines WHERE product_id IS NOT NULL GROUP BY product_id),
daily AS (SELECT product_id, day, arg_min(product_name, row_id) AS name FROM lines
  WHERE product_id IS NOT NULL AND day IS NOT NULL AND product_name IS NOT NULL GROUP BY product_id, day),
marked AS (SELECT *, lag(name) OVER (PARTITION BY product_id ORDER BY day) AS before FROM daily),
begun AS (SELECT * FROM marked WHERE before IS DISTINCT FROM name)
SELECT product_id, day AS valid_from, lead(day) OVER (PARTITION BY product_id ORDER BY day) AS valid_to, name AS product_name, f.c AS category, f.s AS sub_category
FROM begun JOIN firsts USING (product_id)
