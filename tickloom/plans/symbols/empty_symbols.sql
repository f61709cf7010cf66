-- uses: lists
WITH stored AS (SELECT DISTINCT run_ts, symbol FROM tick_snapshots)
SELECT run_ts, symbol, list_pos,
       (SELECT max(s.run_ts) FROM stored s WHERE s.symbol = l.symbol AND s.run_ts < l.run_ts)
           AS last_stored
FROM lists l ANTI JOIN stored USING (run_ts, symbol)
WHERE run_ts IN (SELECT run_ts FROM stored)
