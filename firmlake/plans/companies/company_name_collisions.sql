SELECT split_part(r.company, '  ', 1) AS company, list_sort(list(DISTINCT reg_no)) AS reg_nos,
       count(DISTINCT row_id) AS sightings, last(reg_no ORDER BY fetched_at, row_id) AS latest_reg_no
FROM listing_rows r
WHERE r.company NOT IN ('', '–') AND reg_no NOT IN ('', '–')
GROUP BY 1
HAVING count(DISTINCT reg_no) > 1
