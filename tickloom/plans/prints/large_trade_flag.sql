SELECT DISTINCT trade_id, symbol, (p::DECIMAL(20, 2) * v)::DECIMAL(20, 2) AS trade_value,
       coalesce(a IN ('BU', 'SD') AND trade_value >= 200000000, false) AS hl
FROM trade_prints
