-- uses: prints
SELECT trade_id, symbol, trade_date,
       (sum(if(a = 'BU', v, 0)) OVER w)::DECIMAL(18, 2) AS ba,
       (sum(if(a = 'SD', v, 0)) OVER w)::DECIMAL(18, 2) AS sa
FROM prints WINDOW w AS (PARTITION BY symbol, trade_date ORDER BY traded_at, trade_id)
