WITH paused AS (
    SELECT *, epoch_us(started_at) - lag(epoch_us(started_at)) OVER (
        PARTITION BY worker_id ORDER BY started_at, visit_id) > 1800000000 AS is_break
    FROM ${counted_visits}
), numbered AS (
    SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY worker_id ORDER BY started_at, visit_id) AS session_no
    FROM paused
)
SELECT worker_id, min(started_at) AS session_start, max(started_at) AS session_end,
       first(code ORDER BY started_at, visit_id) AS first_code, last(code ORDER BY started_at, visit_id) AS last_code,
       count(*) AS visits, count(*) FILTER (failed) AS failed_visits
FROM numbered
GROUP BY worker_id, session_no
