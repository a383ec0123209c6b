-- Longest value of each text column, in characters.
SELECT column_name, max_length::INTEGER AS max_length FROM (
  SELECT max(length(order_id)) AS order_id, max(length(customer_id)) AS customer_id,
         max(length(product_id)) AS product_id, max(length(customer_name)) AS customer_name,
         max(length(product_name)) AS product_name, max(length(ship_mode)) AS ship_mode,
         max(length(segment)) AS segment, max(length(category)) AS category,
         max(length(sub_category)) AS sub_category, max(length(region)) AS region,
         max(length(state)) AS state, max(length(city)) AS city, max(length(country)) AS country
  FROM order_extract
) UNPIVOT INCLUDE NULLS (max_length FOR column_name IN (order_id, customer_id, product_id, customer_name,
  product_name, ship_mode, segment, category, sub_category, region, state, city, country))
