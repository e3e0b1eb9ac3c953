SELECT date_trunc('month', make_timestamp(epoch_us(fetched_at)))::DATE AS fetch_month, column_name,
       count(*) FILTER (cell IS NULL) AS null_cells,
       count(*) FILTER (cell = '') AS empty_cells,
       count(*) FILTER (cell = '–') AS dash_cells,
       count(*) FILTER (cell NOT IN ('', '–')) AS filled_cells,
       count(DISTINCT cell) FILTER (cell NOT IN ('', '–')) AS distinct_values,
       (max(length(cell)) FILTER (cell NOT IN ('', '–')))::INTEGER AS max_length
FROM ${listed_cells}
GROUP BY ALL
