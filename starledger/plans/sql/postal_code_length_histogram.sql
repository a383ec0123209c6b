-- Lines per raw postal-code length.
SELECT length(postal_code)::INTEGER AS code_length, count(*)::BIGINT AS n_rows
FROM order_extract GROUP BY 1 ORDER BY n_rows DESC, code_length NULLS LAST
