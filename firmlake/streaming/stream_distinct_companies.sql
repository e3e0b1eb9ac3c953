SELECT DISTINCT upper(code) AS code, company FROM listing_rows WHERE company NOT IN ('', '–')
