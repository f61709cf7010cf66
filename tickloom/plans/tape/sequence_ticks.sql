-- uses: trades
SELECT symbol, trade_date, seq, trade_date + t::TIME AS event_ts,
       p, v, cp, rcp, a, ba, sa, hl, pcp, t
FROM trades
