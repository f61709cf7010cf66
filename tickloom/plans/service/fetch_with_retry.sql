-- uses: planned
WITH replies AS (
    SELECT *, row_number() OVER (PARTITION BY run_ts, symbol, page ORDER BY attempt_id) AS try_no
    FROM attempts WHERE stage = 'page'
), tries AS (
    SELECT run_ts, symbol, page, unnest([1, 2, 3]) AS try_no FROM planned
)
SELECT run_ts, symbol, page, try_no::INTEGER AS try_no, status, error,
       CASE WHEN good THEN 'ok' WHEN try_no = 3 THEN 'gave_up' ELSE 'retry' END AS outcome
FROM tries LEFT JOIN replies USING (run_ts, symbol, page, try_no)
QUALIFY try_no <= coalesce(min(try_no) FILTER (good) OVER (PARTITION BY run_ts, symbol, page), 3)
