SELECT run_ts, symbol, row_pos, trade_date, (run_ts - INTERVAL 9 HOUR)::DATE AS plain_date,
       CASE WHEN regexp_full_match(t, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN trade_date + try_cast(t AS TIME) END AS event_ts,
       event_ts - INTERVAL 7 HOUR AS event_utc
FROM tick_snapshots ASOF LEFT JOIN trading_sessions ON run_ts >= open_ts
