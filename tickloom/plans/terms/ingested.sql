-- The valid ticks of planned pages, numbered per snapshot.
-- uses: page_ticks, planned
SELECT run_ts, symbol,
       row_number() OVER (PARTITION BY run_ts, symbol ORDER BY page, pos) - 1 AS row_pos,
       p, v, cp, rcp, a, ba, sa, hl, pcp, t
FROM page_ticks SEMI JOIN planned USING (run_ts, symbol, page)
WHERE fault IS NULL
