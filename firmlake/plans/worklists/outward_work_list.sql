SELECT outward, row_number() OVER (ORDER BY outward DESC) - 1 AS work_no, count(*) OVER () AS total
FROM (SELECT DISTINCT upper(split_part(code, '-', 1)) AS outward FROM ${read_postcode_dictionary})
WHERE outward <= 'SE14'
