-- uses: trades
SELECT symbol, trade_date, p, v, cp, rcp, a, ba, sa, hl, pcp, t, trade_date + t::TIME AS event_ts
FROM trades
