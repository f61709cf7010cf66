-- The ticks of page answers.
-- uses: typed_ticks, answers
SELECT * EXCLUDE (file_path) FROM typed_ticks SEMI JOIN answers USING (attempt_id)
