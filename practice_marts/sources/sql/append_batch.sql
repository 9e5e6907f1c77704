-- Every row of the log and of the delivery.
SELECT * FROM practice_log
UNION ALL
SELECT * FROM practice_batch
