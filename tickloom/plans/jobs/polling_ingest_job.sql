-- uses: page_ticks
SELECT strftime(run_ts, '%Y-%m-%d_%H-%M-%S') AS etl_ingest_time, symbol, count(*) AS table_rows,
       count(*) AS folder_rows, sum(v)::BIGINT AS volume, max(t) AS newest_t
FROM page_ticks WHERE fault IS NULL GROUP BY ALL
