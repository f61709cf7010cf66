-- uses: trades
WITH days AS (
    SELECT symbol, trade_date, count(DISTINCT p - cp) AS n_candidates, arg_max(p, seq) AS close_p
    FROM trades GROUP BY ALL
), winners AS (
    SELECT symbol, trade_date, first(price ORDER BY votes DESC, price)::DECIMAL(12, 2) AS ref_price
    FROM (SELECT symbol, trade_date, p - cp AS price, count(*) AS votes
          FROM trades WHERE cp IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
), previous AS (
    SELECT symbol, next_date AS trade_date, close_p AS prev_close
    FROM days JOIN (SELECT trade_date, lead(trade_date) OVER (ORDER BY trade_date) AS next_date
                    FROM trading_sessions) USING (trade_date)
)
SELECT symbol, trade_date, ref_price, n_candidates, prev_close,
       (ref_price - prev_close)::DECIMAL(12, 2) AS adjustment
FROM days LEFT JOIN winners USING (symbol, trade_date) LEFT JOIN previous USING (symbol, trade_date)
