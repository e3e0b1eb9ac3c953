SELECT row_id, reg_no, lag(status) OVER (PARTITION BY reg_no ORDER BY fetched_at, row_id) AS old_status,
       status AS new_status, fetched_at AS changed_at
FROM (SELECT DISTINCT row_id, reg_no, status, fetched_at FROM listing_rows)
WHERE reg_no NOT IN ('', '–') AND status NOT IN ('', '–')
QUALIFY old_status <> new_status
