-- Revenue moved away from the names actually sold by the first-name rule.
WITH firsts AS (
  SELECT product_id, arg_min(struct_pack(n := product_name), row_id).n AS first_name,
         count(DISTINCT product_name) AS n_names
  FROM order_extract WHERE product_id IS NOT NULL GROUP BY product_id
  HAVING count(DISTINCT product_name) >= 2)
SELECT f.product_id, f.first_name, f.n_names::BIGINT AS n_names,
       count(*) FILTER (WHERE e.product_name IS DISTINCT FROM f.first_name)::BIGINT AS shifted_lines,
       coalesce(sum(round(e.sales::DECIMAL(18,6), 2)) FILTER (WHERE e.product_name IS DISTINCT FROM f.first_name), 0)::DECIMAL(22,2) AS shifted_revenue
FROM firsts f JOIN order_extract e ON e.product_id = f.product_id
GROUP BY f.product_id, f.first_name, f.n_names
