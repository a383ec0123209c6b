-- Revenue per month in date order.
SELECT d.year::INTEGER AS year, d.month::INTEGER AS month, d.month_name, round(sum(f.sales_amount), 2)::DECIMAL(22,2) AS ca_mensuel
FROM fact_sales f JOIN dim_date d ON f.date_id = d.date_id
GROUP BY d.year, d.month, d.month_name ORDER BY d.year, d.month
