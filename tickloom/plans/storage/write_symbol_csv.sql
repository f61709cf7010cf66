WITH texts AS (
    SELECT run_ts, symbol, row_pos, coalesce(v::VARCHAR, '') AS v,
           coalesce(regexp_replace(COLUMNS('^(p|cp|rcp|ba|sa|pcp)$')::VARCHAR, '0$', ''), ''),
           CASE WHEN regexp_matches(a, '[",\r\n]') THEN '"' || replace(a, '"', '""') || '"'
                ELSE coalesce(a, '') END AS a,
           CASE WHEN regexp_matches(t, '[",\r\n]') THEN '"' || replace(t, '"', '""') || '"'
                ELSE coalesce(t, '') END AS t,
           CASE WHEN hl THEN 'True' WHEN NOT hl THEN 'False' ELSE '' END AS hl
    FROM tick_snapshots WHERE regexp_full_match(symbol, '[A-Z0-9]{1,20}')
), files AS (
    SELECT run_ts, symbol, 'p,v,cp,rcp,a,ba,sa,hl,pcp,t' || chr(10) || string_agg(
               concat_ws(',', p, v, cp, rcp, a, ba, sa, hl, pcp, t) || chr(10), '' ORDER BY row_pos)
               AS content
    FROM texts GROUP BY run_ts, symbol
)
SELECT strftime(run_ts, 'etl_ingest_time_%Y_%m_%d_%H_%M_%S/data_') || symbol || '.csv'
           AS object_key,
       strlen(content) AS n_bytes, sha256(content) AS sha256
FROM files
