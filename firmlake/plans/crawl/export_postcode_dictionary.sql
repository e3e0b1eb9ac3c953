SELECT outward, list(inward ORDER BY url_id) AS inwards, count(*) AS entries
FROM ${url_postcodes}
WHERE reason IS NULL
GROUP BY outward
