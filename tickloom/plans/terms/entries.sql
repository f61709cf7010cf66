-- Watchlist codes (source 0) and stripped file lines (source 1).
-- uses: readings
SELECT run_ts, 0 AS source, response_id AS record, generate_subscripts(codes, 1) AS item,
       account_id, unnest(codes) AS symbol
FROM readings
UNION ALL
SELECT run_ts, 1, line_no, 0, NULL,
       regexp_replace(line, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')
FROM symbol_lines
