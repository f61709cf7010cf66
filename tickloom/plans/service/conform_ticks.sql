-- uses: page_ticks
SELECT run_ts, symbol, page, pos::INTEGER AS pos, split_part(fault, ' ', 1) AS bad_column,
       split_part(fault, ' ', 2) AS reject_reason
FROM page_ticks WHERE fault IS NOT NULL
