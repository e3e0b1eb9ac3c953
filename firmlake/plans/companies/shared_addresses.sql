WITH companies AS (
    SELECT upper(trim(regexp_replace(COLUMNS(['postcode', 'address']), '[\s\v]+', ' ', 'g'), ' ')),
           status, incorporation
    FROM company_store
    WHERE postcode IS NOT NULL AND address IS NOT NULL
)
SELECT postcode, address, count(*) AS companies, count(*) FILTER (status = 'Active') AS active_companies,
       min(incorporation) AS first_incorporation, max(incorporation) AS last_incorporation,
       count(*) / sum(count(*)) OVER (PARTITION BY postcode) AS postcode_share
FROM companies
GROUP BY postcode, address
QUALIFY count(*) >= 5
