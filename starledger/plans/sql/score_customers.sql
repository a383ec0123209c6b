-- Recency, orders and revenue per customer, each scored by the share of customers who do strictly worse.
WITH c AS (
  SELECT customer_id, segment, max(full_date) AS latest, count(DISTINCT order_id) AS nb_commandes, sum(sales_amount)::DECIMAL(22,2) AS ca
  FROM fact_sales JOIN dim_date USING (date_id) JOIN dim_customer USING (customer_id) GROUP BY customer_id, segment),
r AS (SELECT *, ((SELECT max(latest) FROM c) - latest)::INT AS recency_days, count(*) OVER () AS n FROM c)
SELECT customer_id, segment, recency_days, nb_commandes, ca,
  (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INT AS recency_score,
  (1 + 5 * (rank() OVER (ORDER BY nb_commandes) - 1) // n)::INT AS orders_score,
  (1 + 5 * (rank() OVER (ORDER BY ca) - 1) // n)::INT AS revenue_score
FROM r
