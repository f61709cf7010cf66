-- uses: prints
SELECT trade_id, symbol, trade_date, p, (p - lag(p, 1, p) OVER w)::DECIMAL(10, 2) AS pcp
FROM prints WINDOW w AS (PARTITION BY symbol, trade_date ORDER BY traded_at, trade_id)
