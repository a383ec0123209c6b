-- Total revenue, total profit and distinct orders.
SELECT round(sum(sales_amount), 2)::DECIMAL(22,2) AS ca_total, round(sum(profit), 2)::DECIMAL(22,2) AS marge_totale,
       count(DISTINCT order_id)::BIGINT AS nb_commandes
FROM fact_sales
