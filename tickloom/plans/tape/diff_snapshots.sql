-- uses: dated
WITH pairs AS (
    SELECT *, lag(run_ts) OVER (PARTITION BY symbol, trade_date ORDER BY run_ts) AS prev_run_ts
    FROM (SELECT DISTINCT symbol, trade_date, run_ts FROM dated) QUALIFY prev_run_ts IS NOT NULL
), old AS (
    SELECT x.*, p, v, cp, rcp, a, ba, sa, hl, pcp, t
    FROM pairs x JOIN dated k ON k.symbol = x.symbol AND k.run_ts = x.prev_run_ts
), new AS (
    SELECT x.*, p, v, cp, rcp, a, ba, sa, hl, pcp, t
    FROM pairs x JOIN dated k ON k.symbol = x.symbol AND k.run_ts = x.run_ts
)
SELECT run_ts, symbol, p, v, cp, rcp, a, ba, sa, hl, pcp, t, change, trade_date, prev_run_ts,
       count(*) AS copies
FROM (SELECT *, 'kept' AS change FROM (FROM old INTERSECT ALL FROM new)
      UNION ALL SELECT *, 'added' FROM (FROM new EXCEPT ALL FROM old)
      UNION ALL SELECT *, 'lost' FROM (FROM old EXCEPT ALL FROM new))
GROUP BY ALL
