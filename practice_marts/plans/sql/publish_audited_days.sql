-- The audit's verdict on each date of the daily mart.
WITH sessions AS (
    SELECT *, CAST(recitation_timestamp AS DATE) AS event_date
    FROM practice_log
    WHERE id IS NOT NULL AND recitation_timestamp IS NOT NULL
),
days AS (
    SELECT event_date,
           count(*) AS staged_rows,
           count(*) FILTER (user_id IS NULL OR mantra_name IS NULL) AS failing_rows
    FROM (SELECT DISTINCT user_id, mantra_name, event_date FROM sessions)
    GROUP BY event_date
)
SELECT *,
       failing_rows = 0 AS published,
       CASE WHEN failing_rows = 0 THEN staged_rows ELSE 0 END AS visible_rows
FROM days
