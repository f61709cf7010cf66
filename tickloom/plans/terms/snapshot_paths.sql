-- Archive files with the run and symbol that their path names; both are null for a stray file.
SELECT file_path, content,
       regexp_extract(file_path, '/(etl_ingest_time[=_][0-9_-]{19})/data_[A-Z0-9]{1,20}\.csv$', 1)
           AS folder,
       try_strptime(folder, ['etl_ingest_time=%Y-%m-%d_%H-%M-%S',
                             'etl_ingest_time_%Y_%m_%d_%H_%M_%S']) AS run_ts,
       CASE WHEN run_ts IS NOT NULL
            THEN regexp_extract(file_path, 'data_([A-Z0-9]+)\.csv$', 1) END AS symbol,
       string_split(replace(content, chr(13) || chr(10), chr(10)), chr(10)) AS lines,
       regexp_full_match(lines[1], '\x{FEFF}?p,v,cp,rcp,a,ba,sa,hl,pcp,t') AS readable,
       list_filter(lines[2:], lambda line: line <> '') AS data_lines
FROM snapshot_files
