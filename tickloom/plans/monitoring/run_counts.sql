-- uses: lists
WITH days AS (
    SELECT run_ts::DATE AS run_date, count(DISTINCT run_ts) AS n_runs,
           count(DISTINCT (run_ts, batch_id)) FILTER (batch_id IS NOT NULL) AS n_batches
    FROM (SELECT run_ts, symbol FROM tick_snapshots UNION SELECT run_ts, symbol FROM api_responses)
    LEFT JOIN lists USING (run_ts, symbol)
    GROUP BY ALL
)
SELECT *, (sum(n_runs) OVER w)::BIGINT AS runs_so_far,
       (sum(n_batches) OVER w)::BIGINT AS batches_so_far
FROM days WINDOW w AS (ORDER BY run_date)
