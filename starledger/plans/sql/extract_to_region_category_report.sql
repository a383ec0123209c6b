-- Star built from the extract, then revenue and profit per region and category; no rows if a gate of the load fails.
WITH l AS (
  SELECT *, try_strptime(order_date, '%m/%d/%Y')::DATE AS d,
         CASE WHEN length(postal_code) < 5 THEN lpad(postal_code, 5, '0') ELSE postal_code END AS pc
  FROM order_extract),
lines AS (SELECT *, d AS day, pc AS code FROM l),
gate AS (SELECT (SELECT count(*) FROM lines WHERE day IS NULL OR order_id IS NULL OR customer_id IS NULL OR product_id IS NULL OR region IS NULL OR sales IS NULL OR quantity IS NULL
    OR profit IS NULL OR customer_name IS NULL OR segment IS NULL OR country IS NULL OR city IS NULL OR state IS NULL OR quantity <= 0 OR sales < 0)
  + (SELECT count(*) FROM (SELECT customer_id FROM lines GROUP BY customer_id HAVING count(DISTINCT (customer_name, segment)) > 1))
  + (SELECT count(*) FROM (SELECT region FROM lines GROUP BY region, state, city, code HAVING count(DISTINCT country) > 1))
  + (SELECT count(*) FROM (SELECT arg_min((product_name, category, sub_category), row_id) AS f FROM lines GROUP BY product_id) WHERE f[1] IS NULL OR f[2] IS NULL OR f[3] IS NULL) AS bad),
dp AS (SELECT product_id, arg_min(struct_pack(c := category), row_id).c AS category FROM l GROUP BY product_id),
dr AS (SELECT region, state, city, pc, country, row_number() OVER (ORDER BY min(row_id)) AS region_id
       FROM l GROUP BY region, state, city, pc, country),
f AS (
  SELECT dr.region_id, l.product_id, round(l.sales::DECIMAL(18,6), 2)::DECIMAL(12,2) AS sales_amount,
         round(l.profit::DECIMAL(18,6), 2)::DECIMAL(12,2) AS profit
  FROM l LEFT JOIN dr ON dr.region IS NOT DISTINCT FROM l.region AND dr.state IS NOT DISTINCT FROM l.state
              AND dr.city IS NOT DISTINCT FROM l.city AND dr.pc IS NOT DISTINCT FROM l.pc)
SELECT r.region, p.category, round(sum(f.sales_amount), 2)::DECIMAL(22,2) AS ca,
       round(sum(f.profit), 2)::DECIMAL(22,2) AS marge
FROM f JOIN dr r ON f.region_id = r.region_id JOIN dp p ON f.product_id = p.product_id
WHERE (SELECT bad FROM gate) = 0 GROUP BY r.region, p.category ORDER BY ca DESC, r.region, p.category
