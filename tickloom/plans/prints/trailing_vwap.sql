-- uses: prints
SELECT trade_id, symbol, count(*) OVER w AS n_trades, (sum(v) OVER w)::BIGINT AS volume,
       (sum(value) OVER w)::DOUBLE / volume AS vwap
FROM prints
WINDOW w AS (PARTITION BY symbol, trade_date ORDER BY epoch_us(traded_at)
             RANGE BETWEEN 299999999 PRECEDING AND CURRENT ROW)
