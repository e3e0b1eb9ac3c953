SELECT postcode, min(found_at) AS first_found_at, count(*) AS sightings
FROM (SELECT url_id, upper(outward || '-' || inward) AS postcode FROM ${url_postcodes} WHERE reason IS NULL)
JOIN leaf_urls USING (url_id)
ANTI JOIN company_store USING (postcode)
GROUP BY postcode
