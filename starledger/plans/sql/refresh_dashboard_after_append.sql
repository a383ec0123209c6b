-- The dashboard's figures of the published star together with those of the extract's lines, if the extract passes the load's gates.
WITH lines AS (SELECT *, try_strptime(order_date, '%m/%d/%Y')::DATE AS day, CASE WHEN length(postal_code) < 5 THEN lpad(postal_code, 5, '0') ELSE postal_code END AS code FROM order_extract),
gate AS (SELECT (SELECT count(*) FROM lines WHERE day IS NULL OR order_id IS NULL OR customer_id IS NULL OR product_id IS NULL OR region IS NULL OR sales IS NULL OR quantity IS NULL
    OR profit IS NULL OR customer_name IS NULL OR segment IS NULL OR country IS NULL OR city IS NULL OR state IS NULL OR quantity <= 0 OR sales < 0)
  + (SELECT count(*) FROM (SELECT customer_id FROM lines GROUP BY customer_id HAVING count(DISTINCT (customer_name, segment)) > 1))
  + (SELECT count(*) FROM (SELECT region FROM lines GROUP BY region, state, city, code HAVING count(DISTINCT country) > 1))
  + (SELECT count(*) FROM (SELECT arg_min((product_name, category, sub_category), row_id) AS f FROM lines GROUP BY product_id) WHERE f[1] IS NULL OR f[2] IS NULL OR f[3] IS NULL) AS bad),
customers AS (SELECT customer_id, segment FROM dim_customer UNION ALL
  SELECT customer_id, arg_min(segment, row_id) FROM lines WHERE customer_id NOT IN (SELECT customer_id FROM dim_customer) GROUP BY customer_id),
products AS (SELECT product_id, category FROM dim_product UNION ALL
  SELECT product_id, arg_min(category, row_id) FROM lines WHERE product_id NOT IN (SELECT product_id FROM dim_product) GROUP BY product_id),
joined AS (
  SELECT year, region, category, segment, order_id, customer_id, sales_amount, profit, 0 AS new
  FROM fact_sales JOIN dim_date USING (date_id) JOIN dim_region USING (region_id) JOIN dim_product USING (product_id) JOIN dim_customer USING (customer_id)
  UNION ALL
  SELECT year(day), lines.region, p.category, c.segment, order_id, customer_id, round(sales::DECIMAL(18,6), 2), round(profit::DECIMAL(18,6), 2), 1
  FROM lines JOIN products p USING (product_id) JOIN customers c USING (customer_id) WHERE (SELECT bad FROM gate) = 0)
SELECT year, region, category, segment, sum(sales_amount)::DECIMAL(22,2) AS ca, sum(profit)::DECIMAL(22,2) AS marge, count(DISTINCT order_id) AS nb_commandes,
  count(DISTINCT customer_id) AS nb_clients, count(*) AS n_lines, sum(new)::BIGINT AS n_new_lines
FROM joined GROUP BY CUBE (year, region, category, segment) HAVING count(*) > 0
