-- uses: typed_ticks
SELECT attempt_id, pos::INTEGER AS pos, run_ts, symbol, page, p, v, cp, rcp, a, ba, sa, hl, pcp, t
FROM typed_ticks WHERE attempt_id IS NOT NULL AND fault IS NULL
