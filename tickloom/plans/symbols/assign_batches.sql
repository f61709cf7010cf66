-- uses: lists
SELECT run_ts, symbol, list_pos, batch_id FROM lists
