WITH candidates AS (
    SELECT * FROM company_store
    UNION ALL BY NAME
    SELECT * FROM ${format_company_records} JOIN (SELECT DISTINCT row_id, fetched_at FROM listing_rows) USING (row_id)
), winners AS (
    SELECT * EXCLUDE (row_id, fetched_at)
    FROM candidates
    WHERE reg_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY reg_no ORDER BY fetched_at DESC NULLS LAST, row_id DESC, company) = 1
)
SELECT w.*, (
    SELECT coalesce(list_sort(list(DISTINCT c.company)), [])
    FROM candidates c
    WHERE c.reg_no = w.reg_no AND c.company IS NOT NULL AND c.company IS DISTINCT FROM w.company
) AS other_names
FROM winners w
