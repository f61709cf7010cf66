-- uses: answers
SELECT run_ts, symbol, total FROM answers WHERE stage = 'probe' AND total > 0
