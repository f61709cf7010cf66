-- uses: trades
SELECT *, volume / sum(volume) OVER (PARTITION BY symbol, trade_date) AS share,
       row_number() OVER (PARTITION BY symbol, trade_date ORDER BY volume DESC, p) = 1 AS busiest
FROM (SELECT symbol, trade_date, p, sum(v)::BIGINT AS volume,
             sum(if(a = 'BU', v, 0))::BIGINT AS buy_volume,
             sum(if(a = 'SD', v, 0))::BIGINT AS sell_volume
      FROM trades GROUP BY ALL)
