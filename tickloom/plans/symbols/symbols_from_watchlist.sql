-- uses: entries
SELECT run_ts, row_number() OVER (PARTITION BY run_ts ORDER BY record, item) - 1 AS pos,
       account_id, symbol
FROM entries WHERE source = 0
