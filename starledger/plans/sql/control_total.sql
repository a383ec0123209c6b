-- Exact revenue total of the raw extract, rounded after summing.
SELECT round(sum(sales::DECIMAL(18,6)), 2)::DECIMAL(28,2) AS source_total, count(sales)::BIGINT AS n_lines
FROM order_extract
