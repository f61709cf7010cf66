SELECT run_ts, last(e.state ORDER BY e.logged_at, log_id) FILTER (e.state IS NOT NULL) AS state,
       max(e.logged_at) FILTER (e.state IS NOT NULL) AS logged_at,
       count(*) FILTER (e.state = 'Stopped') AS n_stops,
       last(detail ORDER BY e.logged_at, log_id) FILTER (e.state = 'Stopped') AS last_cause
FROM (SELECT DISTINCT * FROM run_events) e GROUP BY ALL
