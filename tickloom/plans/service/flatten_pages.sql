-- uses: page_ticks
SELECT run_ts, symbol, page, pos::INTEGER AS pos, 100 * page::BIGINT + pos AS row_pos,
       p, v, cp, rcp, a, ba, sa, hl, pcp, t
FROM page_ticks
