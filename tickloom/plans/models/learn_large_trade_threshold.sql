-- uses: trades
WITH priced AS (
    SELECT trade_date, value, count(*) OVER (PARTITION BY trade_date) AS n_trades,
           count(*) FILTER (hl) OVER below + count(*) FILTER (NOT hl) OVER at_least AS n_errors,
           max(value) OVER below AS value_below
    FROM trades WHERE a IN ('BU', 'SD') AND hl IS NOT NULL
    WINDOW below AS (PARTITION BY trade_date ORDER BY value
                     RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP),
           at_least AS (PARTITION BY trade_date ORDER BY value DESC)
)
SELECT trade_date, n_trades, value::DECIMAL(20, 2) AS threshold, n_errors,
       value_below::DECIMAL(20, 2) AS value_below
FROM priced QUALIFY row_number() OVER (PARTITION BY trade_date ORDER BY n_errors, value) = 1
