-- uses: trades
SELECT symbol, trade_date, if(t < '12:00:00', 'opening', 'closing') AS auction,
       count(*) AS n_trades,
       sum(v)::BIGINT AS volume, arg_max(p, seq) AS price, sum(v) / max(day_volume) AS day_share
FROM (SELECT *, sum(v) OVER (PARTITION BY symbol, trade_date) AS day_volume FROM trades)
WHERE a IS NULL GROUP BY ALL
