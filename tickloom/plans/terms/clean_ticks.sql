-- Valid stored rows without the repeats inside a snapshot.
-- uses: valid_ticks
SELECT * FROM valid_ticks
QUALIFY row_number() OVER (
    PARTITION BY run_ts, symbol, p, v, cp, rcp, a, ba, sa, hl, pcp, t ORDER BY row_pos) = 1
