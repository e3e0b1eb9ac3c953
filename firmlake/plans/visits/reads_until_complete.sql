WITH cycles AS (
    SELECT *, row_number() OVER (PARTITION BY visit_id ORDER BY read_no)::INTEGER AS cycle_no,
           read_no = max(read_no) OVER (PARTITION BY visit_id) AS is_last
    FROM (SELECT DISTINCT visit_id, read_no FROM listing_rows)
), sizes AS (
    SELECT c.visit_id, cycle_no, c.read_no, is_last,
           if(cycle_no = 1, count(DISTINCT row_id), count(DISTINCT [company])) AS collected
    FROM cycles c JOIN listing_rows r ON r.visit_id = c.visit_id AND r.read_no <= c.read_no
    GROUP BY c.visit_id, cycle_no, c.read_no, is_last
), judged AS (
    SELECT visit_id, cycle_no, read_no, collected,
           CASE WHEN collected = advertised THEN 'complete' WHEN cycle_no = 50 THEN 'limit'
                WHEN is_last THEN 'no_more_reads' END AS stop_reason
    FROM sizes JOIN ${counted_visits} USING (visit_id)
    WHERE advertised > 0
)
SELECT * FROM judged QUALIFY cycle_no <= min(cycle_no) FILTER (stop_reason IS NOT NULL) OVER (PARTITION BY visit_id)
