WITH seats AS (
    SELECT DISTINCT company, upper(trim(unnest(string_split(directors, ',')), ' ')) AS director FROM company_store
)
SELECT director, count(*) AS seats, (sum(count(*)) OVER ())::BIGINT AS total_seats
FROM seats
WHERE director <> ''
GROUP BY director
QUALIFY 1000 * count(*) > total_seats
