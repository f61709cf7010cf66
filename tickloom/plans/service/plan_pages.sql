-- uses: planned
SELECT run_ts, symbol, page,
       format('https://trades.example/intraday/{}?page={}&size=100&headIndex=-1', symbol, page)
           AS url,
       least(100, total - 100 * page)::INTEGER AS expected_rows
FROM planned WHERE regexp_full_match(symbol, '[A-Z0-9]{1,20}')
