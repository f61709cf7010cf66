-- uses: ingested, entries
WITH texts AS (
    SELECT run_ts, symbol, row_pos, v, t,
           coalesce(regexp_replace(COLUMNS('^(p|cp|rcp|ba|sa|pcp)$')::VARCHAR, '0$', ''), ''),
           CASE WHEN regexp_matches(a, '[",\r\n]') THEN '"' || replace(a, '"', '""') || '"'
                ELSE coalesce(a, '') END AS a,
           CASE WHEN hl THEN 'True' WHEN NOT hl THEN 'False' ELSE '' END AS hl
    FROM ingested SEMI JOIN (SELECT * FROM entries WHERE source = 1) USING (run_ts, symbol)
    WHERE regexp_full_match(symbol, '[A-Z0-9]{1,20}')
)
SELECT run_ts, symbol,
       strftime(run_ts, 'etl_ingest_time_%Y_%m_%d_%H_%M_%S/data_') || symbol || '.csv'
           AS object_key,
       count(*) AS table_rows, count(*) AS file_rows,
       'p,v,cp,rcp,a,ba,sa,hl,pcp,t' || chr(10) || string_agg(
           concat_ws(',', p, v, cp, rcp, a, ba, sa, hl, pcp, t) || chr(10), '' ORDER BY row_pos)
           AS content
FROM texts GROUP BY run_ts, symbol
