-- uses: clean_ticks
SELECT run_ts, symbol,
       row_number() OVER (PARTITION BY run_ts, symbol ORDER BY k.row_pos) - 1 AS row_pos,
       k.row_pos AS stored_pos, p, v, cp, rcp, a, ba, sa, hl, pcp, t
FROM clean_ticks k
