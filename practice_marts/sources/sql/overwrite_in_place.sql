-- The log without exact copies and undated rows.
SELECT DISTINCT * FROM practice_log WHERE recitation_timestamp IS NOT NULL
