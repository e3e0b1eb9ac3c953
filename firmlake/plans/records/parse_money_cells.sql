WITH cells AS (
    SELECT DISTINCT row_id, column_name, regexp_replace(cell, '[^0-9.-]', '', 'g') AS digits,
           regexp_replace(cell, '[^A-Za-z]', '', 'g') AS unit
    FROM listing_rows UNPIVOT (cell FOR column_name IN (
        net_assets, turnover, current_assets, total_assets, current_liabilities, total_liabilities))
    WHERE cell NOT IN ('', '–')
), numbers AS (
    SELECT *, CASE unit WHEN 'k' THEN 1000 WHEN 'm' THEN 1000000 ELSE 1 END AS factor,
           CASE WHEN regexp_full_match(digits, if(unit = '', '-?[0-9]+', '-?([0-9]+\.?[0-9]*|\.[0-9]+)'))
                THEN digits END AS figure
    FROM cells
)
SELECT row_id, column_name,
       if(unit = '', try_cast(figure AS BIGINT), try_cast(trunc(try_cast(figure AS DOUBLE) * factor) AS BIGINT))
           AS amount,
       try_cast(trunc(try_cast(figure AS DECIMAL(31, 12)) * factor::DECIMAL(7, 0)) AS BIGINT) AS exact_amount,
       unit NOT IN ('', 'k', 'm') AS unknown_unit
FROM numbers
