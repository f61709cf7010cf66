-- uses: ingested, entries
SELECT * FROM ingested
SEMI JOIN (SELECT * FROM entries WHERE source = 0) USING (run_ts, symbol)
WHERE regexp_full_match(symbol, '[A-Z0-9]{1,20}')
