-- First and last order date.
SELECT min(try_strptime(order_date, '%m/%d/%Y')::DATE) AS first_order_date,
       max(try_strptime(order_date, '%m/%d/%Y')::DATE) AS last_order_date
FROM order_extract
