WITH own AS (
    SELECT code AS outward, advertised AS outward_count FROM ${current_counts} WHERE NOT contains(code, '-')
), parts AS (
    SELECT split_part(code, '-', 1) AS outward, count(*) AS n, sum(advertised)::BIGINT AS total
    FROM ${current_counts}
    WHERE contains(code, '-')
    GROUP BY 1
)
SELECT outward, outward_count, coalesce(n, 0) AS postcodes, coalesce(total, 0) AS postcode_sum,
       outward_count - coalesce(total, 0) AS gap
FROM own FULL JOIN parts USING (outward)
