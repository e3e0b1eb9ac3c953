SELECT visit_id, code IS NOT NULL AS logged, advertised, coalesce(reads, 0) AS reads, coalesce(cells, 0) AS collected,
       coalesce(advertised = coalesce(cells, 0), false) AS complete
FROM ${counted_visits} FULL JOIN ${visit_totals} USING (visit_id)
