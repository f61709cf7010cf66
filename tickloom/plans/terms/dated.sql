-- Valid stored rows with the latest session that had opened when their run started.
-- uses: valid_ticks
SELECT k.*, s.trade_date, s.close_ts
FROM valid_ticks k ASOF JOIN trading_sessions s ON k.run_ts >= s.open_ts
