-- One fact row per line with date and region keys resolved and money rounded to cents.
WITH l AS (
  SELECT *, try_strptime(order_date, '%m/%d/%Y')::DATE AS d,
         CASE WHEN length(postal_code) < 5 THEN lpad(postal_code, 5, '0') ELSE postal_code END AS pc
  FROM order_extract),
dd AS (SELECT d, row_number() OVER (ORDER BY min(row_id)) AS date_id FROM l WHERE d IS NOT NULL GROUP BY d),
dr AS (SELECT region, state, city, pc, country, row_number() OVER (ORDER BY min(row_id)) AS region_id
       FROM l GROUP BY region, state, city, pc, country),
j AS (
  SELECT l.*, dd.date_id, dr.region_id FROM l
  LEFT JOIN dd ON dd.d = l.d
  LEFT JOIN dr ON dr.region IS NOT DISTINCT FROM l.region AND dr.state IS NOT DISTINCT FROM l.state
              AND dr.city IS NOT DISTINCT FROM l.city AND dr.pc IS NOT DISTINCT FROM l.pc)
SELECT row_number() OVER (ORDER BY row_id, region_id)::BIGINT AS sales_id, order_id, date_id::INTEGER AS date_id,
       customer_id, product_id, region_id::INTEGER AS region_id, ship_mode,
       round(sales::DECIMAL(18,6), 2)::DECIMAL(12,2) AS sales_amount, quantity,
       round(discount::DECIMAL(18,6), 2)::DECIMAL(5,2) AS discount,
       round(profit::DECIMAL(18,6), 2)::DECIMAL(12,2) AS profit
FROM j
