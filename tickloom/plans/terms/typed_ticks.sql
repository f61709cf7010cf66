-- The ticks of good page attempts (with attempt_id) and of readable files (with file_path).
-- uses: attempts, snapshot_paths
WITH texts AS (
    SELECT attempt_id, NULL AS file_path, run_ts, symbol, page, pos,
           json_extract_string(element, ['$.p', '$.v', '$.cp', '$.rcp', '$.a', '$.ba', '$.sa',
                                         '$.hl', '$.pcp', '$.t']) AS fields
    FROM (SELECT attempt_id, run_ts, symbol, page, generate_subscripts(elements, 1) - 1 AS pos,
                 unnest(elements) AS element
          FROM attempts WHERE good AND stage = 'page')
    UNION ALL
    SELECT NULL, file_path, run_ts, symbol, NULL, pos, CASE WHEN len(parts) = 10 THEN parts END
    FROM (SELECT file_path, run_ts, symbol, generate_subscripts(data_lines, 1) - 1 AS pos,
                 string_split(unnest(data_lines), ',') AS parts
          FROM snapshot_paths WHERE run_ts IS NOT NULL AND readable)
), numbers AS (
    SELECT *, list_transform(fields, lambda x: nullif(x, '')) AS f,
           list_transform(fields, lambda x:
               CASE WHEN regexp_full_match(x, '[+-]?[0-9]+(\.[0-9]+)?') THEN x END) AS n
    FROM texts
), typed AS (
    SELECT attempt_id, file_path, run_ts, symbol, page, pos, f,
           try_cast(n[1] AS DECIMAL(10, 2)) AS p,
           CASE WHEN regexp_full_match(n[2], '[^.]+(\.0+)?') THEN try_cast(n[2] AS INTEGER) END
               AS v,
           try_cast(n[3] AS DECIMAL(10, 2)) AS cp,
           try_cast(n[4] AS DECIMAL(10, 2)) AS rcp,
           f[5] AS a,
           try_cast(n[6] AS DECIMAL(18, 2)) AS ba,
           try_cast(n[7] AS DECIMAL(18, 2)) AS sa,
           CASE lower(f[8]) WHEN 'true' THEN true WHEN 'false' THEN false END AS hl,
           try_cast(n[9] AS DECIMAL(10, 2)) AS pcp,
           f[10] AS t
    FROM numbers
)
SELECT * EXCLUDE (f),
       CASE WHEN f[1] IS NULL THEN 'p missing'
            WHEN p IS NULL THEN 'p bad_type'
            WHEN p <= 0 THEN 'p bad_value'
            WHEN f[2] IS NULL THEN 'v missing'
            WHEN v IS NULL THEN 'v bad_type'
            WHEN v <= 0 THEN 'v bad_value'
            WHEN f[3] IS NOT NULL AND cp IS NULL THEN 'cp bad_type'
            WHEN f[4] IS NOT NULL AND rcp IS NULL THEN 'rcp bad_type'
            WHEN f[6] IS NOT NULL AND ba IS NULL THEN 'ba bad_type'
            WHEN f[7] IS NOT NULL AND sa IS NULL THEN 'sa bad_type'
            WHEN f[8] IS NOT NULL AND hl IS NULL THEN 'hl bad_type'
            WHEN f[9] IS NOT NULL AND pcp IS NULL THEN 'pcp bad_type'
            WHEN t IS NULL THEN 't missing'
            WHEN NOT regexp_full_match(t, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                THEN 't bad_value' END AS fault
FROM typed
