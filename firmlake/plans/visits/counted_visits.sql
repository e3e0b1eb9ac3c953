-- The visit log with upper-cased codes and each visit's advertised count.
SELECT * REPLACE (upper(code) AS code), http_status IS DISTINCT FROM 200 AS failed,
       CASE WHEN http_status = 200
            THEN try_cast(regexp_replace(split_part(header_text, ' ', 1), '[^0-9]', '', 'g') AS BIGINT)
       END AS advertised
FROM code_visits
