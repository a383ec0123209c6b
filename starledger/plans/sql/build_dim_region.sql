-- One row per distinct address (padded postal code), keyed by first appearance.
WITH l AS (SELECT row_id, region, state, city,
             CASE WHEN length(postal_code) < 5 THEN lpad(postal_code, 5, '0') ELSE postal_code END AS postal_code, country
           FROM order_extract),
firsts AS (SELECT region, state, city, postal_code, country, min(row_id) AS first_row FROM l
           GROUP BY region, state, city, postal_code, country)
SELECT row_number() OVER (ORDER BY first_row)::INTEGER AS region_id, region, state, city, postal_code, country FROM firsts
