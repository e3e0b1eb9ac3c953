-- Every cell of every listed row, once.
SELECT row_id, fetched_at, column_name, cell
FROM (SELECT DISTINCT * EXCLUDE (visit_id, code, read_no, row_no, sort_column, sort_order, loaded_at) FROM listing_rows)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, fetched_at))))
