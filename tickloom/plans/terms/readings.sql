-- Watchlist responses that state a list.
SELECT response_id, run_ts, account_id, json_extract_string(list, '$[*]') AS codes
FROM (SELECT *, json_extract(try_cast(body AS JSON), '$.category[0].ListStockCode') AS list
      FROM watchlist_responses WHERE status = 200)
WHERE json_type(list) = 'ARRAY'
