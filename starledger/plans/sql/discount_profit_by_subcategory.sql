-- Lines, revenue and profit per sub-category and discount level.
SELECT p.sub_category, f.discount::DECIMAL(5,2) AS discount, count(*)::BIGINT AS n_lines,
       round(sum(f.sales_amount), 2)::DECIMAL(22,2) AS ca, round(sum(f.profit), 2)::DECIMAL(22,2) AS marge
FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id GROUP BY p.sub_category, f.discount
