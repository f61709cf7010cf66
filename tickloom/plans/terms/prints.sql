-- Distinct valid prints.
SELECT DISTINCT *, traded_at::DATE AS trade_date, p::DECIMAL(20, 2) * v AS value
FROM trade_prints WHERE p > 0 AND v > 0
