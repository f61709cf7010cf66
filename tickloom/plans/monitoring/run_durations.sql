SELECT run_ts, count(error) FILTER (stage = 'probe') AS probe_errors,
       count(error) FILTER (stage = 'page') AS page_errors,
       ceil((epoch_us(max(finished_at)) - epoch_us(min(started_at))) / 1e6)::BIGINT AS duration_s
FROM (SELECT DISTINCT * FROM api_responses) GROUP BY ALL
