-- Fact rows that a repaired star keeps.
SELECT DISTINCT ON (sales_id) * FROM fact_sales
WHERE customer_id IS NOT NULL AND profit IS NOT NULL AND quantity > 0 AND sales_amount >= 0
  AND date_id IN (SELECT date_id FROM dim_date) AND customer_id IN (SELECT customer_id FROM dim_customer)
  AND product_id IN (SELECT product_id FROM dim_product) AND region_id IN (SELECT region_id FROM dim_region)
