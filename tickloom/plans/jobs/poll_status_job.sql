-- uses: entries, planned, ingested
WITH watched AS (
    SELECT DISTINCT run_ts, symbol FROM entries
    WHERE source = 0 AND regexp_full_match(symbol, '[A-Z0-9]{1,20}')
), wanted AS (
    SELECT run_ts, symbol, 'probe' AS stage, 0 AS page FROM watched
    UNION ALL
    SELECT run_ts, symbol, 'page', page FROM planned SEMI JOIN watched USING (run_ts, symbol)
), requests AS (
    SELECT wanted.*, answers.attempt_id AS answer_id
    FROM wanted LEFT JOIN answers USING (run_ts, symbol, stage, page)
), received AS (
    SELECT * FROM attempts JOIN requests USING (run_ts, symbol, stage, page)
    WHERE answer_id IS NULL OR attempt_id <= answer_id
)
SELECT run_ts, if(run_ts IN (SELECT run_ts FROM readings), 'Running', 'Stopped') AS state,
       (SELECT count(*) FROM watched WHERE run_ts = r.run_ts) AS n_symbols,
       (SELECT count(error) FROM received WHERE run_ts = r.run_ts AND stage = 'probe')
           AS probe_errors,
       (SELECT count(error) FROM received WHERE run_ts = r.run_ts AND stage = 'page')
           AS page_errors,
       (SELECT count(*) FROM requests WHERE run_ts = r.run_ts AND answer_id IS NULL)
           AS n_unanswered,
       (SELECT count(DISTINCT symbol) FROM ingested SEMI JOIN watched USING (run_ts, symbol)
        WHERE run_ts = r.run_ts) AS symbols_done,
       (SELECT ceil((epoch_us(max(finished_at)) - epoch_us(min(started_at))) / 1e6)::BIGINT
        FROM received WHERE run_ts = r.run_ts) AS duration_s
FROM (SELECT DISTINCT run_ts FROM watchlist_responses) r
