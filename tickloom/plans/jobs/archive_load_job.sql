-- uses: file_ticks
WITH chosen AS (
    SELECT file_path FROM file_ticks WHERE fault IS NULL GROUP BY run_ts, symbol, file_path
    QUALIFY row_number() OVER (PARTITION BY run_ts, symbol ORDER BY count(*) DESC, file_path) = 1
)
SELECT run_ts, symbol, row_number() OVER (PARTITION BY file_path ORDER BY pos) - 1 AS row_pos,
       (SELECT max(trade_date) FROM trading_sessions WHERE open_ts <= run_ts) AS trade_date,
       p, v, cp, rcp, a, ba, sa, hl, pcp, t
FROM file_ticks SEMI JOIN chosen USING (file_path) WHERE fault IS NULL
