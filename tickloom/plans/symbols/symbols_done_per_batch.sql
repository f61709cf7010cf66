-- uses: lists
SELECT l.run_ts, batch_id, count(DISTINCT l.symbol) AS n_symbols,
       count(DISTINCT k.symbol) AS n_done, count(row_pos) AS n_rows
FROM lists l LEFT JOIN tick_snapshots k ON k.run_ts = l.run_ts AND k.symbol = l.symbol
WHERE l.run_ts IN (SELECT run_ts FROM tick_snapshots)
GROUP BY ALL
