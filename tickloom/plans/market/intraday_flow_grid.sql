-- uses: trades
WITH quarters AS (
    SELECT symbol, trade_date, time_bucket(INTERVAL 15 MINUTE, trade_date + t::TIME) AS bar_start,
           arg_max(p, seq) AS p, sum(v) AS shares,
           sum(CASE a WHEN 'BU' THEN v WHEN 'SD' THEN -v ELSE 0 END) AS net
    FROM trades GROUP BY ALL
), grid AS (
    SELECT symbol, trade_date,
           unnest(generate_series(min(bar_start), max(bar_start), INTERVAL 15 MINUTE)) AS bar_start
    FROM quarters GROUP BY symbol, trade_date
)
SELECT symbol, trade_date, bar_start, last_value(p IGNORE NULLS) OVER w AS last_p,
       coalesce(shares, 0)::BIGINT AS volume, coalesce(net, 0)::BIGINT AS net_volume,
       (sum(net) OVER w)::BIGINT AS net_so_far
FROM grid LEFT JOIN quarters USING (symbol, trade_date, bar_start)
WINDOW w AS (PARTITION BY symbol, trade_date ORDER BY bar_start)
