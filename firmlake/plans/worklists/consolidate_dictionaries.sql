SELECT DISTINCT lower(outward) AS outward, lower(inward) AS inward FROM ${read_postcode_dictionary}
