WITH texts AS (
    SELECT DISTINCT row_id, nullif(nullif(COLUMNS([
        'status', 'name', 'reg_no', 'type', 'size', 'employees', 'directors', 'website', 'county', 'sic_code'
    ]), ''), '–'),
    try_cast(regexp_extract(COLUMNS(['adversity', 'accounts']), '^-?([0-9]+\.?[0-9]*|\.[0-9]+)$') AS DOUBLE)
    FROM listing_rows
), amounts AS (
    SELECT row_id, map_from_entries(list((column_name, amount))) AS m FROM ${parse_money_cells} GROUP BY row_id
), dates AS (
    SELECT row_id, map_from_entries(list((column_name, parsed_date))) AS d FROM ${parse_date_cells} GROUP BY row_id
), fractions AS (
    SELECT row_id, map_from_entries(list((column_name, fraction))) AS p FROM ${parse_percent_cells} GROUP BY row_id
)
SELECT row_id, company, status, m['net_assets'] AS net_assets, m['turnover'] AS turnover, name, reg_no, type, size,
       employees, adversity, accounts, directors,
       d['incorporation'] AS incorporation, d['accounts_year_end'] AS accounts_year_end,
       d['accounts_due_by'] AS accounts_due_by, d['accounts_last_made'] AS accounts_last_made,
       website, address, county, sic_code,
       m['current_assets'] AS current_assets, m['total_assets'] AS total_assets,
       m['current_liabilities'] AS current_liabilities, m['total_liabilities'] AS total_liabilities,
       p['current_assets_perc'] AS current_assets_perc, p['fixed_assets_perc'] AS fixed_assets_perc,
       p['total_assets_perc'] AS total_assets_perc, p['net_assets_perc'] AS net_assets_perc,
       p['current_liabilities_perc'] AS current_liabilities_perc,
       p['long_term_liabilities_perc'] AS long_term_liabilities_perc,
       p['total_liabilities_perc'] AS total_liabilities_perc, p['turnover_perc'] AS turnover_perc, postcode
FROM texts
JOIN ${split_company_address} USING (row_id)
LEFT JOIN amounts USING (row_id)
LEFT JOIN dates USING (row_id)
LEFT JOIN fractions USING (row_id)
