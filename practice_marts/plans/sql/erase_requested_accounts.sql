-- Each account's rows per table before the erasure, and after it and the next delivery.
WITH due AS (
    SELECT user_id
    FROM erasure_requests
    WHERE user_id IS NOT NULL AND requested_at <= TIMESTAMP '2024-04-01 03:00:00'
),
cleansed AS (
    SELECT user_id, mantra_name, CAST(recitation_timestamp AS DATE) AS event_date
    FROM practice_log
    WHERE id IS NOT NULL AND recitation_timestamp IS NOT NULL
),
entries AS (
    SELECT 'raw' AS table_name, user_id, true AS was_stored FROM practice_log
    UNION ALL SELECT 'raw', user_id, false FROM practice_batch
    UNION ALL SELECT 'extracts', user_id, true FROM api_extracts
    UNION ALL SELECT 'cleansed', user_id, true FROM cleansed
    UNION ALL SELECT 'daily', user_id, true FROM (SELECT DISTINCT * FROM cleansed)
    UNION ALL SELECT 'summary', user_id, true FROM cleansed GROUP BY user_id, mantra_name
),
judged AS (
    SELECT *, coalesce(user_id IN (FROM due), false) AS erased FROM entries
)
SELECT table_name, user_id, erased,
       count(*) FILTER (was_stored) AS rows_before,
       count(*) FILTER (NOT erased) AS rows_after
FROM judged
WHERE was_stored OR NOT erased
GROUP BY ALL
