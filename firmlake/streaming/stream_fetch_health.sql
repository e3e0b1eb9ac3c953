WITH pages AS (
    SELECT DISTINCT page_id, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start,
           NOT coalesce(http_status = 200 AND html <> '', false) AS failed,
           epoch_us(loaded_at) - epoch_us(fetched_at) > 3600000000 AS late, coalesce(length(html), 0) AS chars
    FROM listing_pages
)
SELECT hour_start, count(*) AS pages, count(*) FILTER (failed) AS failed_pages, count(*) FILTER (late) AS late_pages,
       sum(chars)::BIGINT AS html_chars, count(*) FILTER (failed) / count(*) AS failure_rate
FROM pages
GROUP BY hour_start
