-- Monthly revenue (cents per line), lines and distinct orders over the whole extract.
WITH l AS (SELECT try_strptime(order_date, '%m/%d/%Y')::DATE AS d, order_id, round(sales::DECIMAL(18,6), 2) AS c
           FROM order_extract)
SELECT year(d)::INTEGER AS year, month(d)::INTEGER AS month, sum(c)::DECIMAL(28,2) AS ca,
       count(*)::BIGINT AS n_lines, count(DISTINCT order_id)::BIGINT AS n_orders
FROM l WHERE d IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
