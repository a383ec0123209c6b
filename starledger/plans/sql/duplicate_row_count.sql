-- Surplus copies of whole lines.
WITH d AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM order_extract))
SELECT count(*)::BIGINT AS n_rows, (SELECT n FROM d)::BIGINT AS n_distinct,
       (count(*) - (SELECT n FROM d))::BIGINT AS n_duplicates
FROM order_extract
