-- uses: page_ticks, valid_ticks
WITH sightings AS (
    SELECT *, run_ts AS stored_run FROM valid_ticks
    UNION ALL BY NAME SELECT * FROM page_ticks WHERE fault IS NULL
)
SELECT symbol, trade_date, p, v, cp, rcp, a, ba, sa, hl, pcp, t,
       min(run_ts) AS first_seen, max(run_ts) AS last_seen,
       CASE WHEN count(stored_run) = 0 THEN 'inserted'
            WHEN min(run_ts) = min(stored_run) AND max(run_ts) = max(stored_run) THEN 'unchanged'
            ELSE 'updated' END AS change
FROM sightings ASOF JOIN trading_sessions ON run_ts >= open_ts GROUP BY ALL
