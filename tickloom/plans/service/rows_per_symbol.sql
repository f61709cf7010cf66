-- uses: page_ticks
SELECT run_ts, symbol, total, coalesce(n, 0) AS n_rows,
       CASE WHEN total IS NULL THEN 'failed' WHEN total = 0 THEN 'empty'
            WHEN n_rows < total THEN 'incomplete' ELSE 'crawled' END AS outcome
FROM (SELECT DISTINCT run_ts, symbol FROM api_responses WHERE stage = 'probe')
LEFT JOIN (SELECT run_ts, symbol, total FROM answers WHERE stage = 'probe') USING (run_ts, symbol)
LEFT JOIN (SELECT run_ts, symbol, count(*) AS n FROM page_ticks WHERE fault IS NULL GROUP BY ALL)
    USING (run_ts, symbol)
