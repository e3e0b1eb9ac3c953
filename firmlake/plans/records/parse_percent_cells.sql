WITH cells AS (
    SELECT DISTINCT row_id, column_name, regexp_replace(cell, '[^0-9.-]', '', 'g') AS digits
    FROM listing_rows UNPIVOT (cell FOR column_name IN (COLUMNS('_perc')))
    WHERE cell NOT IN ('', '–')
), judged AS (
    SELECT *, CASE WHEN digits = '' THEN 'no_number'
                   WHEN NOT regexp_full_match(digits, '-?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN 'bad_number' END AS reason
    FROM cells
)
SELECT row_id, column_name,
       CASE WHEN reason IS NULL THEN round(try_cast(digits AS DOUBLE) * 100) / 10000 + 0 END AS fraction, reason
FROM judged
