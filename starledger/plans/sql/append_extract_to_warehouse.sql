-- Fact rows that the extract adds to the published star; none if a gate of the load fails.
WITH lines AS (SELECT *, try_strptime(order_date, '%m/%d/%Y')::DATE AS day, CASE WHEN length(postal_code) < 5 THEN lpad(postal_code, 5, '0') ELSE postal_code END AS code FROM order_extract),
gate AS (SELECT (SELECT count(*) FROM lines WHERE day IS NULL OR order_id IS NULL OR customer_id IS NULL OR product_id IS NULL OR region IS NULL OR sales IS NULL OR quantity IS NULL
    OR profit IS NULL OR customer_name IS NULL OR segment IS NULL OR country IS NULL OR city IS NULL OR state IS NULL OR quantity <= 0 OR sales < 0)
  + (SELECT count(*) FROM (SELECT customer_id FROM lines GROUP BY customer_id HAVING count(DISTINCT (customer_name, segment)) > 1))
  + (SELECT count(*) FROM (SELECT region FROM lines GROUP BY region, state, city, code HAVING count(DISTINCT country) > 1))
  + (SELECT count(*) FROM (SELECT arg_min((product_name, category, sub_category), row_id) AS f FROM lines GROUP BY product_id) WHERE f[1] IS NULL OR f[2] IS NULL OR f[3] IS NULL) AS bad),
days AS (SELECT full_date AS day, min(date_id) AS date_id FROM dim_date GROUP BY full_date),
new_days AS (SELECT day, (SELECT max(date_id) FROM dim_date) + row_number() OVER (ORDER BY min(row_id)) AS date_id
  FROM lines WHERE day IS NOT NULL AND day NOT IN (SELECT day FROM days) GROUP BY day),
places AS (SELECT region, state, city, postal_code AS code, min(region_id) AS region_id FROM dim_region GROUP BY ALL),
new_places AS (SELECT region, state, city, code, (SELECT max(region_id) FROM dim_region) + row_number() OVER (ORDER BY min(row_id)) AS region_id
  FROM lines l WHERE NOT EXISTS (SELECT 1 FROM places p WHERE p.region IS NOT DISTINCT FROM l.region AND p.state IS NOT DISTINCT FROM l.state
    AND p.city IS NOT DISTINCT FROM l.city AND p.code IS NOT DISTINCT FROM l.code) GROUP BY region, state, city, code),
all_days AS (SELECT * FROM days UNION ALL SELECT * FROM new_days),
all_places AS (SELECT * FROM places UNION ALL SELECT * FROM new_places)
SELECT (SELECT max(sales_id) FROM fact_sales) + row_number() OVER (ORDER BY row_id) AS sales_id, order_id, d.date_id, customer_id, product_id, p.region_id, ship_mode,
  round(sales::DECIMAL(18,6), 2)::DECIMAL(12,2) AS sales_amount, quantity, round(discount::DECIMAL(18,6), 2)::DECIMAL(5,2) AS discount, round(profit::DECIMAL(18,6), 2)::DECIMAL(12,2) AS profit
FROM lines l JOIN all_days d USING (day) JOIN all_places p ON p.region IS NOT DISTINCT FROM l.region AND p.state IS NOT DISTINCT FROM l.state
  AND p.city IS NOT DISTINCT FROM l.city AND p.code IS NOT DISTINCT FROM l.code
WHERE (SELECT bad FROM gate) = 0
