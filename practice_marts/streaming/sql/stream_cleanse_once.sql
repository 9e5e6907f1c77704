-- Each distinct cleansed row once.
SELECT DISTINCT * FROM practice_log WHERE id IS NOT NULL AND recitation_timestamp IS NOT NULL
