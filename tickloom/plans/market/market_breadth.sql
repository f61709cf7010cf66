-- uses: trades
WITH timed AS (
    SELECT *, date_trunc('minute', trade_date + t::TIME) AS minute FROM trades
), minutes AS (
    SELECT trade_date, unnest(generate_series(min(minute), max(minute), INTERVAL 1 MINUTE))
               AS minute_start
    FROM timed GROUP BY trade_date
), bars AS (
    SELECT symbol, trade_date, minute, last(cp ORDER BY seq) AS cp, sum(value) AS value
    FROM timed GROUP BY ALL
), standings AS (
    SELECT m.trade_date, minute_start, symbol, last(cp ORDER BY minute) AS cp, sum(value) AS value
    FROM minutes m JOIN bars b ON b.trade_date = m.trade_date AND minute <= minute_start
    GROUP BY ALL
)
SELECT trade_date, minute_start, count(*) AS n_traded, count(*) FILTER (cp > 0) AS n_up,
       count(*) FILTER (cp < 0) AS n_down, count(*) FILTER (cp = 0) AS n_flat,
       sum(value) AS turnover_so_far
FROM standings GROUP BY ALL
