-- uses: trades
WITH marks AS (SELECT symbol, trade_date, run_ts, max(t) AS reached FROM dated GROUP BY ALL)
SELECT symbol, trade_date, p, v, cp, rcp, a, ba, sa, hl, pcp, t, first_seen, count(*) AS n_passed,
       max(date_diff('second', t::TIME, reached::TIME)) AS behind_s
FROM trades JOIN marks USING (symbol, trade_date)
WHERE run_ts < first_seen AND reached > t
GROUP BY ALL
