-- uses: lists, planned
WITH wanted AS (
    SELECT run_ts, symbol, 'probe' AS stage, 0 AS page
    FROM lists WHERE run_ts IN (SELECT run_ts FROM api_responses)
    UNION ALL
    SELECT run_ts, symbol, 'page', page FROM planned SEMI JOIN lists USING (run_ts, symbol)
)
SELECT run_ts, symbol, stage, page, count(attempt_id) AS attempts,
       arg_max_null(status, attempt_id) AS last_status
FROM wanted LEFT JOIN attempts USING (run_ts, symbol, stage, page)
GROUP BY ALL HAVING NOT coalesce(bool_or(good), false)
