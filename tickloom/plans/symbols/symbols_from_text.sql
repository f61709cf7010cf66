-- uses: entries
SELECT run_ts, row_number() OVER (PARTITION BY run_ts ORDER BY record) - 1 AS pos, symbol
FROM entries WHERE source = 1
