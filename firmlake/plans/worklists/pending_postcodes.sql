SELECT file_id, outward, pos, code
FROM ${read_postcode_dictionary}
WHERE NOT EXISTS (SELECT 1 FROM company_store WHERE postcode = upper(code))
