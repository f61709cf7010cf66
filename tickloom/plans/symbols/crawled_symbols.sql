-- uses: lists
SELECT run_ts, symbol, list_pos, strftime(run_ts, 'etl_ingest_time_%Y_%m_%d_%H_%M_%S') AS run_label,
       'data_' || symbol AS table_name, run_label || '/' || table_name || '.csv' AS object_key
FROM lists SEMI JOIN tick_snapshots USING (run_ts, symbol)
