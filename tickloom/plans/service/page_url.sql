SELECT DISTINCT run_ts, symbol, stage, page,
       format('https://trades.example/intraday/{}?page={}&size=100&headIndex=-1',
              url_encode(symbol), page) AS url
FROM api_responses
