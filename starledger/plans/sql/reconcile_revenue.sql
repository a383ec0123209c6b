-- Source total against the total of lines rounded to cents.
WITH a AS (SELECT round(sum(sales::DECIMAL(18,6)), 2)::DECIMAL(28,2) AS s,
                  round(sum(round(sales::DECIMAL(18,6), 2)), 2)::DECIMAL(28,2) AS w
           FROM order_extract)
SELECT s AS source_total, w AS warehouse_total, (w - s)::DECIMAL(28,2) AS difference FROM a
