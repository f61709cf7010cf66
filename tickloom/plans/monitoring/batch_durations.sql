-- uses: lists
SELECT run_ts, batch_id, count(*) AS n_attempts, min(r.started_at) AS started_at,
       ((epoch_us(max(finished_at)) - epoch_us(min(r.started_at))) * 0.000001)::DECIMAL(18, 6)
           AS duration_s,
       first(symbol ORDER BY finished_at DESC, symbol) AS last_symbol
FROM (SELECT DISTINCT * FROM api_responses) r JOIN lists USING (run_ts, symbol) GROUP BY ALL
