WITH pieces AS (
    SELECT DISTINCT row_id, string_split(nullif(nullif(company, ''), '–'), '  ') AS parts,
           string_split(address, ' ') AS tokens
    FROM listing_rows
), named AS (
    SELECT row_id, parts[1] AS company,
           CASE WHEN len(parts) > 1 THEN array_to_string(parts[2:], '  ') END AS address,
           coalesce(len(parts) > 2, false) AS extra_parts,
           upper(tokens[-2] || '-' || tokens[-1]) AS postcode
    FROM pieces
)
SELECT *, string_split(postcode, '-')[1] AS outward FROM named
