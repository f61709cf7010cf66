-- uses: trades
WITH runs AS (
    SELECT run_ts, trade_date, count(*) AS n_rows,
           count(DISTINCT (symbol, p, v, cp, rcp, a, ba, sa, hl, pcp, t)) AS n_trades
    FROM dated GROUP BY ALL
)
SELECT run_ts, trade_date, runs.n_rows, n_trades, count(*) FILTER (first_seen = run_ts) AS n_new,
       count(*) FILTER (first_seen = run_ts AND last_seen = run_ts) AS n_only_here,
       count(*) FILTER (first_seen <= run_ts) AS n_known
FROM runs JOIN trades USING (trade_date) GROUP BY ALL
