SELECT run_id, run_kind, ended_at IS NULL AS stopped,
       count(visit_id) AS visits,
       count(visit_id) FILTER (v.advertised IS NULL) AS failed_visits,
       count(visit_id) FILTER (v.advertised = 0) AS empty_visits,
       coalesce(sum(v.advertised), 0)::BIGINT AS advertised,
       coalesce(sum(cells), 0)::BIGINT AS collected,
       last(code ORDER BY v.started_at, visit_id) AS last_code
FROM crawl_runs LEFT JOIN ${counted_visits} v USING (run_id) LEFT JOIN ${visit_totals} USING (visit_id)
GROUP BY run_id, run_kind, ended_at
