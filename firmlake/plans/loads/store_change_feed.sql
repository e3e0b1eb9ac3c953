WITH merged AS (
    SELECT * FROM ${upsert_company_store}
), old_cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM company_store)
    UNPIVOT INCLUDE NULLS (was FOR column_name IN (COLUMNS(* EXCLUDE (company))))
), new_cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM merged)
    UNPIVOT INCLUDE NULLS (becomes FOR column_name IN (COLUMNS(* EXCLUDE (company))))
), differences AS (
    SELECT company, list(column_name ORDER BY column_name) AS changed_columns
    FROM old_cells JOIN new_cells USING (company, column_name)
    WHERE was IS DISTINCT FROM becomes AND NOT coalesce(
        regexp_full_match(column_name, 'adversity|accounts|.*_perc')
            AND abs(try_cast(was AS DOUBLE) - try_cast(becomes AS DOUBLE)) <= 1e-9, false)
    GROUP BY company
)
SELECT n.company, if(o.company IS NULL, 'insert', 'update') AS change, coalesce(changed_columns, []) AS changed_columns,
       o.status AS old_status, n.status AS new_status, o.net_assets AS old_net_assets, n.net_assets AS new_net_assets
FROM merged n LEFT JOIN company_store o ON o.company = n.company LEFT JOIN differences d ON d.company = n.company
WHERE o.company IS NULL OR d.company IS NOT NULL
