-- Lines per value of each categorical column.
SELECT 'ship_mode' AS column_name, ship_mode AS value, count(*)::BIGINT AS n_rows FROM order_extract GROUP BY ship_mode
UNION ALL SELECT 'segment', segment, count(*) FROM order_extract GROUP BY segment
UNION ALL SELECT 'country', country, count(*) FROM order_extract GROUP BY country
UNION ALL SELECT 'region', region, count(*) FROM order_extract GROUP BY region
UNION ALL SELECT 'category', category, count(*) FROM order_extract GROUP BY category
UNION ALL SELECT 'sub_category', sub_category, count(*) FROM order_extract GROUP BY sub_category
ORDER BY column_name, n_rows DESC, value NULLS LAST
