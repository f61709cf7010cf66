-- uses: lists, planned
WITH wanted AS (
    SELECT run_ts, symbol, 'probe' AS stage, 0 AS page FROM lists
    UNION ALL
    SELECT run_ts, symbol, 'page', page FROM planned SEMI JOIN lists USING (run_ts, symbol)
)
SELECT run_ts, symbol, stage, page, (row_number() OVER w)::INTEGER AS try_no, status, error, body,
       CASE WHEN good THEN 'ok' WHEN lead(attempt_id) OVER w IS NULL THEN 'gave_up'
            ELSE 'retry' END AS outcome
FROM wanted LEFT JOIN attempts USING (run_ts, symbol, stage, page)
WINDOW w AS (PARTITION BY run_ts, symbol, stage, page ORDER BY attempt_id)
QUALIFY count(*) FILTER (good) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0
