WITH flights AS (
    SELECT DISTINCT attempt_id, run_ts, started_at, finished_at
    FROM api_responses WHERE finished_at > started_at
), loads AS (
    SELECT run_ts, moment, sum(step) OVER w AS in_flight,
           epoch_us(lead(moment) OVER w) - epoch_us(moment) AS lasts
    FROM (SELECT run_ts, unnest([started_at, finished_at]) AS moment, unnest([1, -1]) AS step
          FROM flights)
    WINDOW w AS (PARTITION BY run_ts ORDER BY moment)
)
SELECT run_ts, coalesce(max(in_flight), 0)::BIGINT AS peak,
       first(moment ORDER BY in_flight DESC, moment) AS peak_at, peak > 48 AS over_cap,
       coalesce(sum(lasts) FILTER (in_flight > 0), 0)::BIGINT AS busy_us
FROM (SELECT DISTINCT run_ts FROM api_responses) LEFT JOIN loads USING (run_ts)
GROUP BY run_ts
