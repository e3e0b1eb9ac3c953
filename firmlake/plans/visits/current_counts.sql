-- Each code's last visit that has a count.
SELECT code, visit_id, advertised
FROM ${counted_visits}
WHERE advertised IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY code ORDER BY started_at DESC, visit_id DESC) = 1
