-- What each visit's rows hold. Wrapping the cell in a list makes null count as a value.
SELECT visit_id, count(DISTINCT read_no) AS reads, count(DISTINCT row_id) AS shown, count(DISTINCT [company]) AS cells
FROM listing_rows
GROUP BY visit_id
