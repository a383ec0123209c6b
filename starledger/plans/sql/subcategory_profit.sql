-- Profit per sub-category with a loss flag.
SELECT p.sub_category, round(sum(f.profit), 2)::DECIMAL(22,2) AS marge, round(sum(f.profit), 2) < 0 AS is_loss
FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id GROUP BY p.sub_category
