-- uses: lists
SELECT run_ts, symbol, row_pos, list_pos, batch_id, p, v, cp, rcp, a, ba, sa, hl, pcp, t
FROM tick_snapshots JOIN lists USING (run_ts, symbol)
