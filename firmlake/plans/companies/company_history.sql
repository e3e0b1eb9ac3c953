WITH sightings AS (
    SELECT DISTINCT row_id, fetched_at, reg_no, string_split(nullif(nullif(company, ''), '–'), '  ')[1] AS company,
           nullif(nullif(status, ''), '–') AS status, nullif(nullif(address, ''), '–') AS address
    FROM listing_rows
    WHERE reg_no NOT IN ('', '–')
), marked AS (
    SELECT *, [company, status, address] IS DISTINCT FROM
              lag([company, status, address]) OVER (PARTITION BY reg_no ORDER BY fetched_at, row_id) AS is_change
    FROM sightings
), numbered AS (
    SELECT *,
           (count(*) FILTER (is_change) OVER (PARTITION BY reg_no ORDER BY fetched_at, row_id))::INTEGER AS version_no
    FROM marked
)
SELECT reg_no, version_no, company, status, address, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY reg_no ORDER BY version_no) AS valid_to, count(*) AS sightings
FROM numbered
GROUP BY reg_no, version_no, company, status, address
