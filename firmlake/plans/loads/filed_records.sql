-- Each listed row as a typed record, filed under the requested code if that is a full postcode.
SELECT r.* REPLACE (if(contains(code, '-'), upper(code), postcode) AS postcode), fetched_at
FROM ${format_company_records} r JOIN (SELECT DISTINCT row_id, code, fetched_at FROM listing_rows) USING (row_id)
WHERE company IS NOT NULL
