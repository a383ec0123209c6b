-- One row per order date, keyed by first appearance in file order.
WITH firsts AS (
  SELECT try_strptime(order_date, '%m/%d/%Y')::DATE AS d, min(row_id) AS first_row
  FROM order_extract WHERE try_strptime(order_date, '%m/%d/%Y') IS NOT NULL GROUP BY 1)
SELECT row_number() OVER (ORDER BY first_row)::INTEGER AS date_id, d AS full_date,
       year(d)::INTEGER AS year, quarter(d)::INTEGER AS quarter, month(d)::INTEGER AS month,
       strftime(d, '%B') AS month_name, day(d)::INTEGER AS day, strftime(d, '%A') AS day_of_week,
       isodow(d) >= 6 AS is_weekend
FROM firsts
