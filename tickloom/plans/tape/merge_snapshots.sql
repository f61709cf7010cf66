-- uses: trades
SELECT * EXCLUDE (seq, value) FROM trades
