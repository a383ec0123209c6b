-- Lines, distinct orders, and lines per order rounded half away from zero.
WITH c AS (SELECT count(*)::HUGEINT AS n, count(DISTINCT order_id)::HUGEINT AS o FROM order_extract)
SELECT n::BIGINT AS n_lines, o::BIGINT AS n_orders,
       CASE WHEN o = 0 THEN NULL
            ELSE (((2 * n * 100 + o) // (2 * o))::DECIMAL(18,0) * 0.01)::DECIMAL(10,2) END AS lines_per_order
FROM c
