-- Distinct attempts, and whether each is good.
SELECT * EXCLUDE (doc),
       CASE WHEN json_type(doc, '$.total') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(json_extract(doc, '$.total') AS BIGINT) END AS total,
       coalesce(status = 200 AND CASE stage WHEN 'probe' THEN total >= 0
                                            ELSE json_type(doc, '$.data') = 'ARRAY' END,
                false) AS good,
       json_extract(doc, '$.data[*]') AS elements
FROM (SELECT DISTINCT *, try_cast(body AS JSON) AS doc FROM api_responses)
