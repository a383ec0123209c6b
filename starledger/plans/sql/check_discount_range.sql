-- Non-null discounts outside [0, 1].
SELECT count(*) FILTER (WHERE discount::DECIMAL(18,6) < 0 OR discount::DECIMAL(18,6) > 1)::BIGINT AS n_lines FROM order_extract
