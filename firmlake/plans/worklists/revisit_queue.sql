WITH known AS (
    SELECT postcode, advertised, coalesce(companies, 0) AS held
    FROM (SELECT DISTINCT upper(code) AS postcode FROM ${read_postcode_dictionary})
    LEFT JOIN ${stored_postcodes} USING (postcode)
    LEFT JOIN ${current_counts} ON code = postcode
), judged AS (
    SELECT *, CASE WHEN advertised IS NULL AND held = 0 THEN 'never_counted'
                   WHEN advertised > 0 AND held = 0 THEN 'not_stored'
                   WHEN advertised > held THEN 'partly_stored' END AS reason
    FROM known
)
SELECT postcode, reason, advertised, held AS "stored", advertised - held AS missing
FROM judged
WHERE reason IS NOT NULL
