-- Per symbol and day, the highest running totals minus the collected volume.
-- uses: trades
SELECT symbol, trade_date, count(*) AS n_trades,
       max(ba)::DECIMAL(22, 2) - coalesce(sum(v) FILTER (a = 'BU'), 0)::BIGINT AS missing_buy,
       max(sa)::DECIMAL(22, 2) - coalesce(sum(v) FILTER (a = 'SD'), 0)::BIGINT AS missing_sell
FROM trades GROUP BY ALL
