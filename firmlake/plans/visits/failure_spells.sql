WITH visits AS (
    SELECT *, lead(started_at) OVER in_time AS next_start,
           row_number() OVER in_time
               - row_number() OVER (PARTITION BY run_id, worker_id, failed ORDER BY started_at, visit_id) AS spell
    FROM ${counted_visits}
    WINDOW in_time AS (PARTITION BY run_id, worker_id ORDER BY started_at, visit_id)
)
SELECT first(visit_id ORDER BY v.started_at, visit_id) AS first_visit_id, run_id, worker_id,
       min(v.started_at) AS started_at, count(*) AS visits, list(code ORDER BY v.started_at, visit_id) AS codes,
       last(next_start ORDER BY v.started_at, visit_id) AS recovered_at
FROM visits v
WHERE failed
GROUP BY run_id, worker_id, spell
