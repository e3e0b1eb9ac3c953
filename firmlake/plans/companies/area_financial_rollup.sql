WITH placed AS (
    SELECT *, unnest(['postcode', 'outward', 'area', 'all']) AS grain,
           unnest([code, split_part(code, '-', 1), regexp_extract(code, '^[A-Z]*'), '']) AS place
    FROM (SELECT *, upper(coalesce(postcode, '')) AS code FROM company_store)
)
SELECT grain, place, count(*) AS companies, count(*) FILTER (status = 'Active') AS active_companies,
       sum(net_assets)::DECIMAL(38, 0) AS net_assets, sum(turnover)::DECIMAL(38, 0) AS turnover,
       count(turnover) AS with_turnover
FROM placed
GROUP BY grain, place
