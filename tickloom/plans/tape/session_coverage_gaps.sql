WITH seen AS (
    SELECT symbol, trade_date, bool_or(run_ts >= close_ts) AS covered
    FROM tick_snapshots ASOF JOIN trading_sessions ON run_ts >= open_ts GROUP BY ALL
), spans AS (
    SELECT symbol, min(trade_date) AS since, max(trade_date) AS until FROM seen GROUP BY ALL
), grid AS (
    SELECT symbol, trade_date, covered,
           count(*) FILTER (covered) OVER (PARTITION BY symbol ORDER BY trade_date) AS stretch
    FROM spans JOIN trading_sessions ON trade_date BETWEEN since AND until
    LEFT JOIN seen USING (symbol, trade_date)
)
SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*) AS n_sessions,
       count(covered) AS n_intraday
FROM grid WHERE covered IS NOT true GROUP BY symbol, stretch
