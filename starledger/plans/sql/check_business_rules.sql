-- Lines with quantity <= 0 and lines with negative unrounded revenue.
SELECT 'quantity_positive' AS rule, count(*) FILTER (WHERE quantity <= 0)::BIGINT AS violations,
       count(*) FILTER (WHERE quantity <= 0) = 0 AS passed FROM order_extract
UNION ALL
SELECT 'sales_not_negative', count(*) FILTER (WHERE sales::DECIMAL(18,6) < 0)::BIGINT,
       count(*) FILTER (WHERE sales::DECIMAL(18,6) < 0) = 0 FROM order_extract
