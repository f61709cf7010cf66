-- uses: answers
WITH objects AS (
    SELECT *, row_number() OVER () AS object_no, count(*) OVER (PARTITION BY run_ts) AS n_objects
    FROM (SELECT run_ts, unnest(elements) AS element FROM answers WHERE stage = 'page')
    WHERE json_type(element) = 'OBJECT'
), members AS (
    SELECT run_ts, object_no, n_objects, unnest(json_keys(element)) AS field,
           generate_subscripts(json_keys(element), 1) AS place,
           unnest(json_type(element, '$.*')) AS kind
    FROM objects
), counted AS (
    SELECT run_ts, n_objects, field, count(*) AS n_ticks,
           CASE WHEN kind = 'VARCHAR' THEN 'string'
                WHEN kind IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(kind)
                ELSE 'number' END AS json_type
    FROM (SELECT * FROM members QUALIFY place = max(place) OVER (PARTITION BY object_no, field))
    GROUP BY ALL
)
SELECT run_ts, field, json_type, n_ticks,
       (n_objects - sum(n_ticks) OVER (PARTITION BY run_ts, field))::BIGINT AS n_absent,
       field IN ('p', 'v', 'cp', 'rcp', 'a', 'ba', 'sa', 'hl', 'pcp', 't') AS declared
FROM counted
