-- Distinct (customer_id, customer_name, segment) triples.
SELECT DISTINCT customer_id, customer_name, segment FROM order_extract
