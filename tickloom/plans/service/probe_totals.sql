-- uses: lists, attempts
SELECT run_ts, symbol, status, CASE WHEN good THEN total END AS total
FROM lists LEFT JOIN (SELECT * FROM attempts WHERE stage = 'probe') USING (run_ts, symbol)
WHERE run_ts IN (SELECT run_ts FROM api_responses)
QUALIFY row_number() OVER (PARTITION BY run_ts, symbol ORDER BY attempt_id) = 1
