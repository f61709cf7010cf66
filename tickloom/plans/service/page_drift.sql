-- uses: page_ticks
WITH pages AS (
    SELECT run_ts, symbol, count(*) AS n_pages, max(total) - min(total) AS total_drift
    FROM answers WHERE stage = 'page' GROUP BY ALL HAVING count(*) > 1
), ticks AS (
    SELECT run_ts, symbol, count(*) AS copies, count(DISTINCT page) AS on_pages
    FROM page_ticks WHERE fault IS NULL
    GROUP BY run_ts, symbol, p, v, cp, rcp, a, ba, sa, hl, pcp, t
)
SELECT run_ts, symbol, n_pages, total_drift, coalesce(sum(copies), 0)::BIGINT AS n_rows,
       count(copies) AS n_distinct, count(*) FILTER (on_pages > 1) AS n_on_several_pages
FROM pages LEFT JOIN ticks USING (run_ts, symbol) GROUP BY ALL
