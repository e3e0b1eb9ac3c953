SELECT company, total_assets, total_liabilities, net_assets,
       (total_assets::HUGEINT - total_liabilities - net_assets)::DECIMAL(38, 0) AS gap
FROM company_store
WHERE abs(gap) > 2
  AND 50 * abs(gap) > greatest(abs(total_assets::HUGEINT), abs(total_liabilities::HUGEINT), abs(net_assets::HUGEINT))
