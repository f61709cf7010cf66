-- uses: valid_ticks
WITH cents AS (
    SELECT *, (cp * 100)::BIGINT AS change, nullif(((p - cp) * 100)::BIGINT, 0) AS base,
           lag(t) OVER (PARTITION BY run_ts, symbol ORDER BY row_pos) AS t_above
    FROM valid_ticks
), checked AS (
    SELECT run_ts, symbol, count(*) AS n_valid,
           count(*) - count(DISTINCT (p, v, cp, rcp, a, ba, sa, hl, pcp, t)) AS n_repeats,
           count(*) FILTER (a NOT IN ('BU', 'SD')) AS n_odd_side,
           count(*) FILTER (rcp * 10 <> sign(change) * sign(base)
                            * ((20 * abs(change) + abs(base)) // (2 * abs(base)))) AS n_bad_rcp,
           count(*) FILTER (hl <> (coalesce(a IN ('BU', 'SD'), false)
                                   AND p::DECIMAL(20, 2) * v >= 200000000)) AS n_bad_hl,
           count(*) FILTER (t > t_above) AS n_unordered,
           count(DISTINCT p - cp) AS n_ref_prices
    FROM cents GROUP BY ALL
)
SELECT run_ts, symbol, n_rows, n_rows - coalesce(n_valid, 0) AS n_invalid,
       coalesce(COLUMNS('n_repeats|n_odd_side|n_bad_rcp|n_bad_hl|n_unordered|n_ref_prices'), 0)
FROM (SELECT run_ts, symbol, count(*) AS n_rows FROM tick_snapshots GROUP BY ALL)
LEFT JOIN checked USING (run_ts, symbol)
