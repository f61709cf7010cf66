-- uses: trades
SELECT symbol, trade_date, p, v, cp, rcp, a, ba, sa, hl, pcp, t, first_seen FROM trades
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC, seq DESC) = 1
