SELECT run_ts, stage, count(*) AS n_attempts, count(error) AS n_errors,
       count(*) FILTER (status = 200) AS n_ok, count(*) FILTER (status <> 200) AS n_refused,
       count(*) - count(DISTINCT (symbol, page)) AS n_retries
FROM (SELECT DISTINCT * FROM api_responses) GROUP BY ALL
