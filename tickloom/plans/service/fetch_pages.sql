-- uses: planned
SELECT run_ts, symbol, page, status, body, error, coalesce(status = 200, false) AS ok
FROM planned LEFT JOIN (SELECT * FROM attempts WHERE stage = 'page') USING (run_ts, symbol, page)
QUALIFY row_number() OVER (PARTITION BY run_ts, symbol, page ORDER BY attempt_id) = 1
