-- The fraction is rounded in whole numbers, since dividing decimals gives a float here.
SELECT trade_id, symbol, try_cast(p - ref_price AS DECIMAL(10, 2)) AS cp,
       try_cast(sign(change) * sign(base) * ((20 * abs(change) + abs(base)) // (2 * abs(base)))
                * 0.1
                AS DECIMAL(10, 2)) AS rcp
FROM (SELECT DISTINCT *, ((p - ref_price) * 100)::BIGINT AS change,
             nullif((ref_price * 100)::BIGINT, 0) AS base
      FROM trade_prints)
