-- uses: trades
SELECT trade_date,
       (row_number() OVER (PARTITION BY trade_date ORDER BY turnover DESC, symbol))::INTEGER
           AS place,
       symbol, turnover, turnover / sum(turnover) OVER (PARTITION BY trade_date) AS market_share,
       large_turnover
FROM (SELECT symbol, trade_date, sum(value) AS turnover, sum(if(hl, value, 0)) AS large_turnover
      FROM trades GROUP BY ALL)
QUALIFY place <= 10
