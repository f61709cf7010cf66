-- uses: trades
WITH returns AS (
    SELECT symbol, trade_date, cp::DOUBLE / (p - cp)::DOUBLE AS own
    FROM (SELECT * FROM trades QUALIFY seq = max(seq) OVER (PARTITION BY symbol, trade_date))
    WHERE p - cp > 0
), levels AS (
    SELECT *, round(avg(own) OVER (PARTITION BY trade_date), 15) AS market,
           product(1 + own) OVER (PARTITION BY symbol ORDER BY trade_date) AS level
    FROM returns
), peaks AS (
    SELECT *, greatest(1, max(level) OVER (PARTITION BY symbol ORDER BY trade_date)) AS peak
    FROM levels
)
SELECT symbol, count(*) AS n_days, product(1 + own) AS growth, min(level / peak) AS trough_ratio,
       stddev_samp(own) AS volatility,
       CASE WHEN min(market) < max(market) THEN regr_slope(own, market) END AS beta
FROM peaks GROUP BY symbol
