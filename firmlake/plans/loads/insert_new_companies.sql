SELECT * EXCLUDE (row_id, fetched_at), row_id
FROM ${filed_records}
WHERE company NOT IN (SELECT company FROM company_store)
QUALIFY row_number() OVER (PARTITION BY company ORDER BY fetched_at, row_id) = 1
