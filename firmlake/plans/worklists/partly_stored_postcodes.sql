SELECT postcode, visit_id, advertised, companies AS "stored", advertised - companies AS shortfall
FROM ${current_counts} JOIN ${stored_postcodes} ON postcode = code
WHERE companies < advertised
