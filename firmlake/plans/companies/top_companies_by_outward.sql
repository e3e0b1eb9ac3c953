SELECT outward,
       row_number() OVER (PARTITION BY outward ORDER BY net_assets DESC NULLS LAST, company)::INTEGER AS top_rank,
       company, net_assets, postcode
FROM (SELECT *, upper(split_part(postcode, '-', 1)) AS outward FROM company_store WHERE postcode IS NOT NULL)
QUALIFY top_rank <= 10
