-- uses: prints
SELECT symbol, date_trunc('minute', traded_at) AS bar_start,
       first(p ORDER BY traded_at, trade_id) AS open_p, max(p) AS high_p, min(p) AS low_p,
       last(p ORDER BY traded_at, trade_id) AS close_p, count(*) AS n_trades,
       sum(v)::BIGINT AS volume
FROM prints GROUP BY ALL
