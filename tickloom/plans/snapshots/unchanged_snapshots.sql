WITH contents AS (
    SELECT run_ts, symbol, count(*) AS n_rows,
           list(json_array(p, v, cp, rcp, a, ba::VARCHAR, sa::VARCHAR, hl, pcp, t)::VARCHAR
                ORDER BY row_pos) AS ticks
    FROM tick_snapshots GROUP BY ALL
), compared AS (
    SELECT run_ts, symbol, n_rows,
           coalesce(ticks = lag(ticks) OVER (PARTITION BY symbol ORDER BY run_ts), false)
               AS unchanged
    FROM contents
)
SELECT *, max(run_ts) FILTER (NOT unchanged) OVER (PARTITION BY symbol ORDER BY run_ts)
           AS same_since
FROM compared
