-- uses: trades
WITH steps AS (
    SELECT *, lag(t) OVER w AS from_t,
           [ba::DECIMAL(20, 2) - lag(ba, 1, 0) OVER w - if(a = 'BU', v, 0),
            sa::DECIMAL(20, 2) - lag(sa, 1, 0) OVER w - if(a = 'SD', v, 0)] AS excesses
    FROM trades WINDOW w AS (PARTITION BY symbol, trade_date ORDER BY seq)
)
SELECT * FROM (
    SELECT symbol, trade_date, seq AS before_seq, unnest(['BU', 'SD']) AS side,
           unnest(excesses)::DECIMAL(20, 2) AS volume, from_t, t AS to_t,
           (p - pcp)::DECIMAL(12, 2) AS last_price
    FROM steps)
WHERE volume > 0
