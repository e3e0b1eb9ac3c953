WITH complete AS (
    SELECT code, visit_id
    FROM ${counted_visits} v
    WHERE advertised = (SELECT count(DISTINCT company) FROM listing_rows r WHERE r.visit_id = v.visit_id)
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY started_at DESC, visit_id DESC) = 1
), shown AS (
    SELECT visit_id, upper(code) AS code, string_split(company, '  ')[1] AS company FROM listing_rows
)
SELECT company, postcode, visit_id,
       EXISTS (FROM shown r WHERE r.company = s.company AND contains(r.code, '-') AND r.code <> s.postcode)
           AS seen_elsewhere
FROM company_store s JOIN complete c ON c.code = s.postcode
WHERE NOT EXISTS (FROM shown r WHERE r.visit_id = c.visit_id AND r.company = s.company)
