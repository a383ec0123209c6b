-- Ten (name, segment) customer groups with the most revenue.
SELECT c.customer_name, c.segment, round(sum(f.sales_amount), 2)::DECIMAL(22,2) AS ca_cumule,
       count(DISTINCT f.order_id)::BIGINT AS nb_commandes
FROM fact_sales f JOIN dim_customer c ON f.customer_id = c.customer_id
GROUP BY c.customer_name, c.segment ORDER BY ca_cumule DESC, c.customer_name, c.segment LIMIT 10
