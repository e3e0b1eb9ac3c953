SELECT *, coalesce(nullif(regexp_extract(upper(postcode), '^[A-Z]*'), ''), '0') AS area FROM company_store
