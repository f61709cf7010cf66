-- Stored rows with a positive price and size and a proper time of day.
SELECT * FROM tick_snapshots
WHERE p > 0 AND v > 0 AND regexp_full_match(t, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
