-- Padded postal codes that are not five characters.
WITH p AS (SELECT CASE WHEN length(postal_code) < 5 THEN lpad(postal_code, 5, '0') ELSE postal_code END AS pc FROM order_extract)
SELECT count(pc)::BIGINT AS n_checked, count(*) FILTER (WHERE length(pc) <> 5)::BIGINT AS n_bad,
       count(*) FILTER (WHERE length(pc) <> 5) = 0 AS passed
FROM p
