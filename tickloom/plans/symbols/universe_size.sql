-- uses: entries
WITH kinds AS (
    SELECT run_ts, symbol,
           CASE WHEN regexp_full_match(coalesce(symbol, ''), '[\t-\r\x{85}\pZ]*') THEN 'blank'
                WHEN regexp_full_match(symbol, '[A-Z0-9]{1,20}') THEN 'safe'
                ELSE 'unsafe' END AS kind
    FROM entries
)
SELECT run_ts, count(kind) AS n_entries, count(*) FILTER (kind = 'blank') AS n_blank,
       count(*) FILTER (kind = 'unsafe') AS n_unsafe,
       count(*) FILTER (kind = 'safe') - count(DISTINCT symbol) FILTER (kind = 'safe') AS n_repeats,
       count(DISTINCT symbol) FILTER (kind = 'safe') AS n_symbols,
       (n_symbols + 49) // 50 AS n_batches
FROM (SELECT run_ts FROM watchlist_responses UNION SELECT run_ts FROM symbol_lines)
LEFT JOIN kinds USING (run_ts)
GROUP BY run_ts
