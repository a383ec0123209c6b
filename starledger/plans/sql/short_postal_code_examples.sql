-- First ten (state, city, code) groups in file order with a four-character code.
SELECT state, city, postal_code, min(row_id)::BIGINT AS first_row_id
FROM order_extract WHERE length(postal_code) = 4
GROUP BY state, city, postal_code ORDER BY first_row_id LIMIT 10
