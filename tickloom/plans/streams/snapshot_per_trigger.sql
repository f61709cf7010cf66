-- uses: page_ticks
SELECT strftime(run_ts, '%Y-%m-%d_%H-%M-%S') AS etl_ingest_time, run_ts, symbol,
       row_number() OVER (PARTITION BY run_ts, symbol ORDER BY page, pos) - 1 AS row_pos,
       p, v, cp, rcp, a, ba, sa, hl, pcp, t
FROM page_ticks WHERE fault IS NULL
