-- The first good attempt of each request.
-- uses: attempts
SELECT * FROM attempts WHERE good
QUALIFY row_number() OVER (PARTITION BY run_ts, symbol, stage, page ORDER BY attempt_id) = 1
