SELECT strftime(run_ts, '%Y-%m-%d_%H-%M-%S') AS etl_ingest_time, * EXCLUDE (run_ts)
FROM tick_snapshots
