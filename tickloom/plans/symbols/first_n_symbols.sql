-- uses: lists
SELECT run_ts, symbol, list_pos FROM lists
WHERE list_pos < CASE WHEN run_ts IN (SELECT run_ts FROM symbol_lines) THEN 10 ELSE 5 END
