SELECT time_bucket(INTERVAL 30 SECOND, finished_at) - to_seconds(back) AS window_start, stage,
       count(*) AS n_attempts, count(error) AS n_errors,
       count(*) FILTER (status <> 200) AS n_refused,
       count(error) / count(*) AS error_rate
FROM (SELECT *, unnest([0, 30]) AS back FROM (SELECT DISTINCT * FROM api_responses))
GROUP BY ALL
