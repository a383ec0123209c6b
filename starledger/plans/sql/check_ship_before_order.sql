-- Lines shipped strictly before they were ordered.
SELECT count(*) FILTER (WHERE try_strptime(ship_date, '%m/%d/%Y') < try_strptime(order_date, '%m/%d/%Y'))::BIGINT AS n_lines
FROM order_extract
