-- Each run's safe symbols at their first occurrence.
-- uses: entries
SELECT run_ts, symbol,
       row_number() OVER (PARTITION BY run_ts ORDER BY source, record, item) - 1 AS list_pos,
       list_pos // 50 AS batch_id
FROM (SELECT * FROM entries WHERE regexp_full_match(symbol, '[A-Z0-9]{1,20}')
      QUALIFY row_number() OVER (PARTITION BY run_ts, symbol ORDER BY source, record, item) = 1)
