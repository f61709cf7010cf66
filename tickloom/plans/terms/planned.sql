-- The pages that the probe answers call for.
-- uses: answers
SELECT run_ts, symbol, total, unnest(range(total // 100 + 1))::INTEGER AS page
FROM answers WHERE stage = 'probe' AND total > 0
