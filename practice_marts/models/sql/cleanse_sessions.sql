-- The raw rows of the quarter that have an id.
SELECT *
FROM practice_log
WHERE id IS NOT NULL
  AND CAST(recitation_timestamp AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
