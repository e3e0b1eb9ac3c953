SELECT * EXCLUDE (row_id, fetched_at)
FROM (
    SELECT * FROM company_store
    UNION ALL BY NAME
    SELECT * FROM ${filed_records} WHERE row_id IN (SELECT row_id FROM ${first_seen_rows})
)
QUALIFY row_number() OVER (PARTITION BY company ORDER BY fetched_at DESC NULLS LAST, row_id DESC) = 1
