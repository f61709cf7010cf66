-- uses: readings
WITH numbered AS (
    SELECT *, row_number() OVER w AS reading, lead(run_ts) OVER w AS next_run
    FROM readings WINDOW w AS (PARTITION BY account_id ORDER BY run_ts, response_id)
), held AS (
    SELECT *, reading - row_number() OVER (PARTITION BY account_id, symbol ORDER BY reading)
               AS stretch
    FROM (SELECT account_id, run_ts, reading, next_run, unnest(list_distinct(codes)) AS symbol
          FROM numbered)
    WHERE regexp_full_match(symbol, '[A-Z0-9]{1,20}')
)
SELECT account_id, symbol, min(run_ts) AS valid_from, arg_max_null(next_run, reading) AS valid_to,
       count(*) AS n_readings
FROM held GROUP BY account_id, symbol, stretch
