WITH kept AS (
    SELECT *, count(*) OVER (PARTITION BY visit_id, company) AS sightings
    FROM (SELECT DISTINCT row_id, visit_id, read_no, row_no, company FROM listing_rows)
    QUALIFY row_number() OVER (PARTITION BY visit_id, company ORDER BY read_no, row_no, row_id) = 1
)
SELECT row_id, visit_id, row_number() OVER (PARTITION BY visit_id ORDER BY read_no, row_no, row_id) - 1 AS record_no,
       read_no, company, sightings
FROM kept
