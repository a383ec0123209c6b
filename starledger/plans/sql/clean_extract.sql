-- The extract cleaned: dates parsed, short postal codes padded, money exact.
SELECT row_id, order_id, try_strptime(order_date, '%m/%d/%Y')::DATE AS order_date,
       try_strptime(ship_date, '%m/%d/%Y')::DATE AS ship_date, ship_mode, customer_id, customer_name, segment,
       country, city, state,
       CASE WHEN length(postal_code) < 5 THEN lpad(postal_code, 5, '0') ELSE postal_code END AS postal_code,
       region, product_id, category, sub_category, product_name,
       sales::DECIMAL(18,6) AS sales, quantity, discount::DECIMAL(18,6) AS discount, profit::DECIMAL(18,6) AS profit
FROM order_extract
