-- uses: balances
SELECT symbol, trade_date, n_trades, missing_buy::DECIMAL(22, 2) AS missing_buy,
       missing_sell::DECIMAL(22, 2) AS missing_sell
FROM balances WHERE missing_buy > 0 OR missing_sell > 0
