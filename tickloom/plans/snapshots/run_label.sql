SELECT DISTINCT run_ts, strftime(run_ts, 'etl_ingest_time_%Y_%m_%d_%H_%M_%S') AS run_label,
       strftime(run_ts, '%Y-%m-%d_%H-%M-%S') AS etl_ingest_time
FROM tick_snapshots
