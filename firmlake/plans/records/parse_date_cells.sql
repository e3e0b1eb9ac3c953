WITH cells AS (
    SELECT DISTINCT row_id, column_name, cell, trim(regexp_replace(cell, '[\s\v]+', ' ', 'g'), ' ') AS spaced
    FROM listing_rows UNPIVOT (cell FOR column_name IN (
        incorporation, accounts_year_end, accounts_due_by, accounts_last_made))
    WHERE cell NOT IN ('', '–')
), dates AS (
    SELECT *, CASE WHEN regexp_full_match(spaced, '[0-9]{1,2} [A-Za-z]{3} [0-9]{4}') AND spaced NOT LIKE '%0000'
                   THEN try_strptime(spaced, '%d %b %Y')::DATE END AS parsed_date
    FROM cells
)
SELECT row_id, column_name, parsed_date, coalesce(parsed_date::VARCHAR || ' 00:00:00', cell) AS date_text
FROM dates
