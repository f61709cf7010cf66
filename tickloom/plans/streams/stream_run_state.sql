SELECT run_ts, last(e.state ORDER BY e.logged_at, log_id) AS state, max(e.logged_at) AS logged_at,
       min(e.logged_at) AS first_logged_at, bool_or(e.state = 'Stopped') AS ever_stopped
FROM run_events e WHERE e.state IS NOT NULL GROUP BY ALL
