WITH companies AS (
    SELECT coalesce(sic_code, 'unknown') AS sic_code, coalesce(size, 'unknown') AS size, net_assets, turnover,
           CASE WHEN NOT isnan(turnover_perc) THEN turnover_perc END AS turnover_perc
    FROM company_store
)
SELECT sic_code, size, count(*) AS companies, count(*) / sum(count(*)) OVER (PARTITION BY sic_code) AS industry_share,
       median(net_assets::DOUBLE) AS median_net_assets, median(turnover::DOUBLE) AS median_turnover,
       median(turnover_perc) AS median_turnover_perc
FROM companies
GROUP BY sic_code, size
