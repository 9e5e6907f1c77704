-- The cleansed rows of a range of times.
SELECT *
FROM practice_log
WHERE id IS NOT NULL
  AND recitation_timestamp >= TIMESTAMP '2024-02-26 18:00:00'
  AND recitation_timestamp < TIMESTAMP '2024-03-04 06:00:00'
