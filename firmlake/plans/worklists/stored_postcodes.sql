SELECT postcode, upper(split_part(postcode, '-', 1)) AS outward, count(*) AS companies
FROM company_store
WHERE postcode IS NOT NULL
GROUP BY postcode
