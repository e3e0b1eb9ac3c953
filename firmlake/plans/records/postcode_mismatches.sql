SELECT DISTINCT row_id, upper(code) AS requested, postcode AS derived,
       CASE WHEN postcode IS NULL THEN 'none'
            WHEN outward = split_part(upper(code), '-', 1) THEN 'same_outward' ELSE 'other' END AS kind
FROM listing_rows JOIN ${split_company_address} USING (row_id)
WHERE contains(code, '-') AND postcode IS DISTINCT FROM upper(code)
