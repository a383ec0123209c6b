-- Sales of each product id under the name that was valid on the order date.
WITH periods AS (WITH lines AS (SELECT row_id, product_id, product_name, category, sub_category, try_strptime(order_date, '%m/%d/%Y')::DATE AS day FROM order_extract),
firsts AS (SELECT product_id, arg_min(struct_pack(c := category, s := sub_category), row_id) AS f FROM lines WHERE product_id IS NOT NULL GROUP BY product_id),
daily AS (SELECT product_id, day, arg_min(product_name, row_id) AS name FROM lines
  WHERE product_id IS NOT NULL AND day IS NOT NULL AND product_name IS NOT NULL GROUP BY product_id, day),
marked AS (SELECT *, lag(name) OVER (PARTITION BY product_id ORDER BY day) AS before FROM daily),
begun AS (SELECT * FROM marked WHERE before IS DISTINCT FROM name)
SELECT product_id, day AS valid_from, lead(day) OVER (PARTITION BY product_id ORDER BY day) AS valid_to, name AS product_name, f.c AS category, f.s AS sub_category
FROM begun JOIN firsts USING (product_id)),
f AS (SELECT product_id, full_date, quantity, sales_amount, profit FROM fact_sales JOIN dim_date USING (date_id)),
first AS (SELECT product_id, min(valid_from) AS valid_from FROM periods GROUP BY product_id)
SELECT f.product_id, p.product_name, count(*) AS n_lines, sum(quantity)::BIGINT AS units, sum(sales_amount)::DECIMAL(22,2) AS ca, sum(profit)::DECIMAL(22,2) AS marge
FROM f LEFT JOIN first USING (product_id) LEFT JOIN periods p ON p.product_id = f.product_id AND greatest(f.full_date, first.valid_from) >= p.valid_from
  AND (p.valid_to IS NULL OR greatest(f.full_date, first.valid_from) < p.valid_to)
GROUP BY f.product_id, p.product_name
