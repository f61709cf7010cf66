SELECT run_ts, symbol, row_pos, trade_date, p, v, cp, rcp, a, ba, sa, hl, pcp, t,
       min(run_ts) OVER (PARTITION BY symbol, trade_date, p, v, cp, rcp, a, ba, sa, hl, pcp, t)
           AS first_stored
FROM tick_snapshots ASOF LEFT JOIN trading_sessions ON run_ts >= open_ts
