-- uses: file_ticks
SELECT file_path, pos AS row_pos, run_ts, symbol, p, v, cp, rcp, a, ba, sa, hl, pcp, t
FROM file_ticks
