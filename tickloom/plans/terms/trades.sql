-- Distinct trades with their place in tape order.
-- uses: dated
SELECT *, row_number() OVER (
           PARTITION BY symbol, trade_date
           ORDER BY t, ba::DECIMAL(20, 2) + sa, a IS NULL, p, v, pcp, cp, rcp, a, ba, sa, hl)
               AS seq,
       p::DECIMAL(20, 2) * v AS value
FROM (SELECT symbol, trade_date, p, v, cp, rcp, a, ba, sa, hl, pcp, t,
             min(run_ts) AS first_seen, max(run_ts) AS last_seen, count(*) AS n_rows
      FROM dated GROUP BY ALL)
