WITH attempts AS (
    SELECT *, CASE WHEN visit_id IN (SELECT visit_id FROM listing_rows) THEN 'loaded'
                   WHEN advertised = 0 THEN 'empty' ELSE 'failed' END AS outcome
    FROM ${counted_visits}
)
SELECT code,
       coalesce(last(outcome ORDER BY started_at, visit_id) FILTER (outcome <> 'failed'), 'retry') AS state,
       count(*) AS attempts,
       count(*) FILTER (outcome = 'failed') AS failures,
       last(run_id ORDER BY started_at, visit_id) AS last_run_id,
       last(started_at ORDER BY started_at, visit_id) AS last_attempt_at
FROM attempts
GROUP BY code
