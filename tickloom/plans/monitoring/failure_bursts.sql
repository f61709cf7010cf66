WITH failures AS (
    SELECT *, coalesce(started_at > lag(started_at) OVER w + INTERVAL 1 SECOND, true) AS opens
    FROM (SELECT DISTINCT * FROM api_responses
          WHERE error IS NOT NULL OR status IS DISTINCT FROM 200)
    WINDOW w AS (PARTITION BY run_ts ORDER BY started_at)
)
SELECT run_ts, min(started_at) AS burst_start, max(finished_at) AS burst_end,
       count(*) AS n_failures, count(DISTINCT symbol) AS n_symbols
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY run_ts ORDER BY started_at) AS burst
      FROM failures)
GROUP BY run_ts, burst
