-- Sessions with notes and at least 108 repetitions.
SELECT * FROM practice_log WHERE "count" >= 108 AND notes IS NOT NULL
