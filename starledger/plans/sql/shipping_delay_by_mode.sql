-- Days from order to shipment per ship mode.
WITH l AS (
  SELECT ship_mode, date_diff('day', try_strptime(order_date, '%m/%d/%Y')::DATE, try_strptime(ship_date, '%m/%d/%Y')::DATE) AS d
  FROM order_extract),
g AS (
  SELECT ship_mode, count(*) AS n, count(d) AS nd, sum(d)::HUGEINT AS s, max(d) AS mx, count(*) FILTER (WHERE d < 0) AS nb
  FROM l GROUP BY ship_mode)
SELECT ship_mode, n::BIGINT AS n_lines, nd::BIGINT AS n_dated,
  CASE WHEN nd = 0 THEN NULL
       ELSE ((sign(s) * ((2 * abs(s) * 100 + nd) // (2 * nd)))::DECIMAL(18,0) * 0.01)::DECIMAL(10,2) END AS avg_delay_days,
  mx::INTEGER AS max_delay_days, nb::BIGINT AS n_shipped_before_order
FROM g ORDER BY ship_mode NULLS LAST
