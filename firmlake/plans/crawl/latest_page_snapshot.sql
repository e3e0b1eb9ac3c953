WITH fetches AS (
    SELECT *, coalesce(http_status = 200 AND html <> '', false) AS good FROM browse_pages
), latest AS (
    SELECT url, page_id, fetched_at, length(html)::INTEGER AS html_length
    FROM fetches
    WHERE good
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1
), counts AS (
    SELECT url, count(*) AS fetches, count(*) FILTER (NOT good) AS failed_fetches,
           count(DISTINCT html) FILTER (good) AS versions
    FROM fetches
    GROUP BY url
)
SELECT url, page_id, fetched_at, html_length, fetches, failed_fetches, versions
FROM counts LEFT JOIN latest USING (url)
