-- uses: trades
WITH closes AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS day_no
    FROM (SELECT symbol, trade_date, arg_max(p, seq) AS close_p FROM trades GROUP BY ALL)
)
SELECT c.symbol, c.trade_date, c.close_p,
       sum(e.close_p * if(e.day_no = 1, 1, 1 / 3) * pow(2 / 3, c.day_no - e.day_no)) AS smoothed
FROM closes c JOIN closes e ON e.symbol = c.symbol AND e.day_no <= c.day_no
GROUP BY ALL
