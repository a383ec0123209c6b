-- Top three product names per category, ties kept.
WITH g AS (
  SELECT p.category, p.product_name, sum(f.sales_amount) AS ca,
         rank() OVER (PARTITION BY p.category ORDER BY sum(f.sales_amount) DESC) AS rang_categorie
  FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id GROUP BY p.category, p.product_name)
SELECT category, product_name, round(ca, 2)::DECIMAL(22,2) AS ca, rang_categorie::INTEGER AS rang_categorie
FROM g WHERE rang_categorie <= 3 ORDER BY category, rang_categorie, product_name
