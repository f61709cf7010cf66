-- uses: file_ticks, page_ticks, valid_ticks
WITH sightings AS (
    SELECT * FROM valid_ticks
    UNION ALL BY NAME SELECT * FROM file_ticks WHERE fault IS NULL
    UNION ALL BY NAME SELECT * FROM page_ticks WHERE fault IS NULL
), merged AS (
    SELECT symbol, trade_date, p, v, cp, rcp, a, ba, sa, hl, pcp, t, min(run_ts) AS first_seen,
           max(run_ts) AS last_seen, count(DISTINCT run_ts) AS n_runs
    FROM sightings ASOF JOIN trading_sessions ON run_ts >= open_ts GROUP BY ALL
)
SELECT symbol, trade_date, row_number() OVER (
           PARTITION BY symbol, trade_date
           ORDER BY t, ba::DECIMAL(20, 2) + sa, a IS NULL, p, v, pcp, cp, rcp, a, ba, sa, hl)
               AS seq,
       * EXCLUDE (symbol, trade_date)
FROM merged
