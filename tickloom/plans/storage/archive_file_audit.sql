-- uses: file_ticks
WITH counted AS (
    SELECT *, CASE WHEN run_ts IS NOT NULL AND readable THEN len(data_lines) END AS n_lines,
           CASE WHEN n_lines IS NOT NULL THEN coalesce(n, 0) END AS n_valid
    FROM snapshot_paths
    LEFT JOIN (SELECT file_path, count(*) AS n FROM file_ticks WHERE fault IS NULL GROUP BY ALL)
        USING (file_path)
)
SELECT file_path,
       CASE WHEN run_ts IS NULL THEN 'stray' WHEN content = '' THEN 'empty'
            WHEN NOT readable THEN 'bad_header' WHEN n_lines = 0 THEN 'no_rows'
            WHEN n_valid < n_lines THEN 'damaged' ELSE 'ok' END AS verdict,
       strlen(content) AS n_bytes, n_lines, n_valid
FROM counted
