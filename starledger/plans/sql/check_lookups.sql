-- Lines finding no date or no address in the dimensions built from the same extract.
WITH lines AS (
  SELECT try_strptime(order_date, '%m/%d/%Y')::DATE AS d, region, state, city,
         CASE WHEN length(postal_code) < 5 THEN lpad(postal_code, 5, '0') ELSE postal_code END AS pc, country
  FROM order_extract),
dd AS (SELECT DISTINCT d FROM lines WHERE d IS NOT NULL),
dr AS (SELECT DISTINCT region, state, city, pc, country FROM lines),
j AS (
  SELECT l.*, dd.d IS NULL AS no_date,
         NOT EXISTS (SELECT 1 FROM dr WHERE dr.region IS NOT DISTINCT FROM l.region AND dr.state IS NOT DISTINCT FROM l.state
                     AND dr.city IS NOT DISTINCT FROM l.city AND dr.pc IS NOT DISTINCT FROM l.pc) AS no_region
  FROM lines l LEFT JOIN dd ON dd.d = l.d)
SELECT count(*) FILTER (WHERE no_date)::BIGINT AS n_no_date,
       count(*) FILTER (WHERE no_region)::BIGINT AS n_no_region,
       count(*) FILTER (WHERE no_date OR no_region)::BIGINT AS n_unmatched,
       count(*) FILTER (WHERE no_date OR no_region) = 0 AS passed
FROM j
