WITH due AS (
    SELECT coalesce(county, 'unknown') AS county, company, DATE '2024-01-01' - accounts_due_by AS late
    FROM company_store
    WHERE status = 'Active' AND accounts_due_by IS NOT NULL
)
SELECT county, count(*) AS companies, count(*) FILTER (late > 0) AS overdue,
       count(*) FILTER (late > 0) / count(*) AS overdue_share,
       first(company ORDER BY late DESC, company) FILTER (late > 0) AS worst_company,
       (max(late) FILTER (late > 0))::INTEGER AS worst_days
FROM due
GROUP BY county
