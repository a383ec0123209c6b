-- One row per product id, every attribute from its first line in file order (nulls included).
WITH f AS (
  SELECT product_id,
         arg_min(struct_pack(n := product_name, c := category, s := sub_category), row_id) AS first_line
  FROM order_extract GROUP BY product_id)
SELECT product_id, first_line.n AS product_name, first_line.c AS category, first_line.s AS sub_category FROM f
