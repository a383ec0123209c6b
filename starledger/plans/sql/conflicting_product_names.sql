-- First twenty (id, name) pairs behind product ids with several names.
WITH pairs AS (
  SELECT DISTINCT product_id, product_name FROM order_extract
  WHERE product_id IS NOT NULL AND product_name IS NOT NULL),
several AS (SELECT product_id FROM pairs GROUP BY product_id HAVING count(*) > 1)
SELECT product_id, product_name FROM pairs WHERE product_id IN (SELECT product_id FROM several)
ORDER BY product_id, product_name LIMIT 20
