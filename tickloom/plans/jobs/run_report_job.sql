-- uses: lists, page_ticks
WITH requests AS (
    SELECT run_ts, count(error) FILTER (stage = 'probe') AS probe_errors,
           count(error) FILTER (stage = 'page') AS page_errors,
           ceil((epoch_us(max(finished_at)) - epoch_us(min(started_at))) / 1e6)::BIGINT
               AS duration_s
    FROM attempts GROUP BY ALL
), states AS (
    SELECT run_ts, last(state ORDER BY logged_at, log_id) FILTER (state IS NOT NULL) AS state
    FROM run_events GROUP BY ALL
), sizes AS (
    SELECT run_ts, count(*) AS n FROM lists GROUP BY ALL
), done AS (
    SELECT run_ts, count(DISTINCT symbol) AS n FROM page_ticks WHERE fault IS NULL GROUP BY ALL
)
SELECT run_ts, coalesce(sizes.n, 0) AS n_symbols, (n_symbols + 49) // 50 AS n_batches,
       coalesce(probe_errors, 0) AS probe_errors, coalesce(page_errors, 0) AS page_errors,
       coalesce(done.n, 0) AS symbols_done, duration_s, state
FROM requests FULL JOIN states USING (run_ts)
LEFT JOIN sizes USING (run_ts) LEFT JOIN done USING (run_ts)
