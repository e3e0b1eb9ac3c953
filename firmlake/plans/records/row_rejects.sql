WITH faults AS (
    SELECT row_id, column_name, 'bad_money' AS reason FROM ${parse_money_cells} WHERE amount IS NULL
    UNION ALL SELECT row_id, column_name, 'bad_date' FROM ${parse_date_cells} WHERE parsed_date IS NULL
    UNION ALL SELECT row_id, column_name, 'bad_percent' FROM ${parse_percent_cells} WHERE fraction IS NULL
    UNION ALL SELECT row_id, 'company', 'no_company' FROM ${split_company_address} WHERE company IS NULL
    UNION ALL SELECT row_id, 'company', 'extra_parts' FROM ${split_company_address} WHERE extra_parts
    UNION ALL SELECT row_id, 'address', 'no_postcode' FROM ${split_company_address} WHERE postcode IS NULL
    UNION ALL
    SELECT DISTINCT row_id, column_name, 'bad_number'
    FROM listing_rows UNPIVOT (cell FOR column_name IN (adversity, accounts))
    WHERE NOT regexp_full_match(cell, '|–|-?([0-9]+\.?[0-9]*|\.[0-9]+)')
)
SELECT row_id, column_name, cell, reason FROM faults JOIN ${listed_cells} USING (row_id, column_name)
