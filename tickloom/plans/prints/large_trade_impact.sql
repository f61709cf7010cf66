-- uses: prints
WITH large AS (
    SELECT *, lag(p) OVER (PARTITION BY symbol, trade_date ORDER BY traded_at, trade_id)
               AS price_before
    FROM prints QUALIFY a IN ('BU', 'SD') AND value >= 200000000
), followed AS (
    SELECT l.trade_id, l.symbol, l.a, price_before,
           arg_max(o.p, (o.traded_at, o.trade_id)) AS price_after,
           sum(if(o.traded_at > l.traded_at, o.v, 0))::BIGINT AS volume_after
    FROM large l JOIN prints o ON o.symbol = l.symbol AND o.trade_date = l.trade_date
        AND o.traded_at BETWEEN l.traded_at AND l.traded_at + INTERVAL 5 MINUTE
    GROUP BY ALL
)
SELECT *, ((price_after - price_before) * if(a = 'SD', -1, 1))::DECIMAL(10, 2) AS impact
FROM followed
