-- Fact rows built from the extract (address matches multiply lines) against its lines.
WITH lines AS (
  SELECT region, state, city,
         CASE WHEN length(postal_code) < 5 THEN lpad(postal_code, 5, '0') ELSE postal_code END AS pc
  FROM order_extract),
dr AS (SELECT DISTINCT region, state, city,
         CASE WHEN length(postal_code) < 5 THEN lpad(postal_code, 5, '0') ELSE postal_code END AS pc, country
       FROM order_extract),
f AS (SELECT count(*) AS n FROM lines l LEFT JOIN dr ON dr.region IS NOT DISTINCT FROM l.region
        AND dr.state IS NOT DISTINCT FROM l.state AND dr.city IS NOT DISTINCT FROM l.city AND dr.pc IS NOT DISTINCT FROM l.pc)
SELECT (SELECT count(*) FROM order_extract)::BIGINT AS n_source, (SELECT n FROM f)::BIGINT AS n_fact,
       (SELECT count(*) FROM order_extract) = (SELECT n FROM f) AS passed
