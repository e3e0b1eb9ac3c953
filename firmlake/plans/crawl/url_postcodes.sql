WITH codes AS (
    SELECT url_id, contains(url, 'postcode/') AS marked,
           string_split(regexp_extract(url, 'postcode/([^/]*)', 1), '-') AS parts
    FROM leaf_urls
)
SELECT url_id,
       CASE WHEN len(parts) = 2 THEN parts[1] END AS outward,
       CASE WHEN len(parts) = 2 THEN parts[2] END AS inward,
       CASE WHEN marked IS NOT TRUE THEN 'no_marker' WHEN len(parts) <> 2 THEN 'bad_code' END AS reason
FROM codes
