-- The ticks of readable snapshot files.
-- uses: typed_ticks
SELECT * EXCLUDE (attempt_id, page) FROM typed_ticks WHERE file_path IS NOT NULL
