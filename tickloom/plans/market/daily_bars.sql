-- uses: trades
SELECT symbol, trade_date, arg_min(p, seq) AS open_p, max(p) AS high_p, min(p) AS low_p,
       arg_max(p, seq) AS close_p, count(*) AS n_trades, sum(v)::BIGINT AS volume,
       sum(if(a = 'BU', v, 0))::BIGINT AS buy_volume,
       sum(if(a = 'SD', v, 0))::BIGINT AS sell_volume,
       sum(value) AS turnover, sum(value)::DOUBLE / sum(v) AS vwap
FROM trades GROUP BY ALL
