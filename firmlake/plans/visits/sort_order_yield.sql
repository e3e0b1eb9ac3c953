WITH totals AS (
    SELECT coalesce(sort_column, 'default') AS sort_column, coalesce(sort_order, 'default') AS sort_order,
           count(DISTINCT (visit_id, read_no)) AS reads, count(DISTINCT row_id) AS rows_shown,
           count(DISTINCT row_id) FILTER (row_id IN (SELECT row_id FROM ${first_seen_rows})) AS new_rows
    FROM listing_rows
    GROUP BY 1, 2
)
SELECT *, new_rows / reads AS new_per_read FROM totals
