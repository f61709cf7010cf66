-- uses: trades, entries
WITH watched AS (
    SELECT DISTINCT account_id, trade_date, symbol
    FROM entries ASOF JOIN trading_sessions ON run_ts >= open_ts
    WHERE source = 0 AND regexp_full_match(symbol, '[A-Z0-9]{1,20}')
), days AS (
    SELECT symbol, trade_date, sum(value) AS traded, arg_max_null(cp, seq) AS change
    FROM trades GROUP BY ALL
)
SELECT account_id, trade_date, count(*) AS n_symbols, count(traded) AS n_traded,
       count(*) FILTER (change > 0) AS n_up, count(*) FILTER (change < 0) AS n_down,
       coalesce(sum(traded), 0) AS turnover,
       first(symbol ORDER BY traded DESC, symbol) FILTER (traded IS NOT NULL) AS top_symbol
FROM watched LEFT JOIN days USING (symbol, trade_date) GROUP BY ALL
