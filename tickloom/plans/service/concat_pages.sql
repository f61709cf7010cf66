-- uses: page_ticks, file_ticks
SELECT run_ts, symbol, row_pos, p, v, cp, rcp, a, ba, sa, hl, pcp, t, page, file_path
FROM (SELECT *, 100 * page::BIGINT + pos AS row_pos FROM page_ticks
      UNION ALL BY NAME SELECT *, pos AS row_pos FROM file_ticks
      UNION ALL BY NAME SELECT * FROM tick_snapshots)
