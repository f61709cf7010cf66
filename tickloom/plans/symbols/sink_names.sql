SELECT DISTINCT run_ts, symbol, strftime(run_ts, 'etl_ingest_time_%Y_%m_%d_%H_%M_%S') AS run_label,
       CASE WHEN regexp_full_match(symbol, '[A-Z0-9]{1,20}') THEN 'data_' || symbol END
           AS table_name,
       run_label || '/' || table_name || '.csv' AS object_key
FROM tick_snapshots
