WITH cells AS (
    SELECT DISTINCT row_id, fetched_at, column_name, regexp_replace(cell, '[^0-9.-]', '', 'g') AS digits,
           lower(regexp_replace(cell, '[^A-Za-z]', '', 'g')) AS unit
    FROM listing_rows UNPIVOT (cell FOR column_name IN (
        net_assets, turnover, current_assets, total_assets, current_liabilities, total_liabilities))
), evidence AS (
    SELECT reg_no, accounts_last_made, column_name, fetched_at, row_id,
           try_cast(trunc(try_cast(digits AS DECIMAL(28, 9)) * (CASE unit
               WHEN '' THEN 1 WHEN 'k' THEN 1000 WHEN 'm' THEN 1000000 WHEN 'bn' THEN 1000000000
           END)::DECIMAL(10, 0)) AS BIGINT)::HUGEINT AS amount
    FROM cells JOIN ${format_company_records} USING (row_id)
    WHERE regexp_full_match(digits, if(unit = '', '-?[0-9]+', '-?([0-9]+\.?[0-9]*|\.[0-9]+)'))
), repairs AS (
    SELECT company, column_name, arg_max(amount, (fetched_at, row_id)) FILTER (
               abs(amount) > 100 * abs(stored::HUGEINT)
               AND list_bool_or([abs(amount - stored::HUGEINT * f) <= f FOR f IN [1000, 1000000, 1000000000]])
           )::BIGINT AS mended
    FROM company_store UNPIVOT (stored FOR column_name IN (
        net_assets, turnover, current_assets, total_assets, current_liabilities, total_liabilities))
    JOIN evidence USING (reg_no, accounts_last_made, column_name)
    GROUP BY company, column_name
    HAVING mended IS NOT NULL AND min(abs(amount - stored)) > 1
), per_company AS (
    SELECT company, map_from_entries(list((column_name, mended))) AS m FROM repairs GROUP BY company
)
SELECT company_store.* REPLACE (
           coalesce(m['net_assets'], net_assets) AS net_assets,
           coalesce(m['turnover'], turnover) AS turnover,
           coalesce(m['current_assets'], current_assets) AS current_assets,
           coalesce(m['total_assets'], total_assets) AS total_assets,
           coalesce(m['current_liabilities'], current_liabilities) AS current_liabilities,
           coalesce(m['total_liabilities'], total_liabilities) AS total_liabilities),
       coalesce(list_sort(map_keys(m)), []) AS repaired
FROM company_store LEFT JOIN per_company USING (company)
