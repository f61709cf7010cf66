-- uses: clean_ticks
SELECT run_ts, symbol, row_pos,
       (ba::DECIMAL(20, 2) - lag(ba, 1, 0) OVER w - if(a = 'BU', v, 0))::DECIMAL(20, 2)
           AS missing_buy,
       (sa::DECIMAL(20, 2) - lag(sa, 1, 0) OVER w - if(a = 'SD', v, 0))::DECIMAL(20, 2)
           AS missing_sell,
       (p - lag(p, 1, p) OVER w - pcp)::DECIMAL(12, 2) AS price_gap
FROM clean_ticks
WINDOW w AS (PARTITION BY run_ts, symbol ORDER BY row_pos DESC)
QUALIFY missing_buy <> 0 OR missing_sell <> 0 OR price_gap <> 0
