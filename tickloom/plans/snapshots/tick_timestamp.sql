SELECT run_ts, symbol, row_pos,
       CASE WHEN regexp_full_match(t, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN (run_ts - INTERVAL 9 HOUR)::DATE + try_cast(t AS TIME) END AS event_ts,
       event_ts - INTERVAL 7 HOUR AS event_utc
FROM tick_snapshots
