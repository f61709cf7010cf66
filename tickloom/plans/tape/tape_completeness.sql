-- uses: balances
WITH runs AS (
    SELECT symbol, trade_date, close_ts, count(DISTINCT run_ts) AS n_snapshots,
           max(run_ts) AS latest
    FROM dated GROUP BY ALL
)
SELECT symbol, trade_date, n_snapshots, n_trades,
       count(*) FILTER (last_seen < latest) AS n_lost_by_latest,
       missing_buy::DECIMAL(22, 2) AS missing_buy, missing_sell::DECIMAL(22, 2) AS missing_sell,
       latest >= close_ts AS seen_after_close
FROM balances JOIN runs USING (symbol, trade_date) JOIN trades USING (symbol, trade_date)
GROUP BY ALL
