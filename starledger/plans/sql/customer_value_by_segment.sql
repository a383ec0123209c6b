-- Buying customers, orders and revenue per customer, by segment.
WITH g AS (
  SELECT c.segment, count(DISTINCT f.customer_id)::HUGEINT AS nc, count(DISTINCT f.order_id)::HUGEINT AS no,
         (sum(f.sales_amount) * 100)::HUGEINT AS s
  FROM fact_sales f JOIN dim_customer c ON f.customer_id = c.customer_id GROUP BY c.segment)
SELECT segment, nc::BIGINT AS n_customers, no::BIGINT AS n_orders,
  (((2 * no * 100 + nc) // (2 * nc))::DECIMAL(18,0) * 0.01)::DECIMAL(10,2) AS orders_per_customer,
  ((sign(s) * ((2 * abs(s) + nc) // (2 * nc)))::DECIMAL(18,0) * 0.01)::DECIMAL(22,2) AS revenue_per_customer
FROM g ORDER BY revenue_per_customer DESC, segment
