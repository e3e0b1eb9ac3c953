WITH visits AS (
    SELECT visit_id, code, advertised, coalesce(if(reads = 1, shown, cells), 0) AS collected
    FROM ${counted_visits} LEFT JOIN ${visit_totals} USING (visit_id)
)
SELECT *, round_even(10000 * collected / nullif(advertised, 0), 0) / 100 AS coverage_pct,
       CASE WHEN advertised IS NULL THEN 'no_count' WHEN advertised = 0 THEN 'empty'
            WHEN collected = advertised THEN 'complete' WHEN collected < advertised THEN 'short'
            ELSE 'over' END AS outcome
FROM visits
