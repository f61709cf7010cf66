-- uses: planned
SELECT run_ts, symbol, count(*) AS pages_planned, count(attempt_id) AS pages_answered,
       CASE WHEN count(attempt_id) = count(*) THEN max(finished_at) END AS completed_at
FROM planned LEFT JOIN (SELECT * FROM answers WHERE stage = 'page') USING (run_ts, symbol, page)
GROUP BY ALL
