-- What each of the three tables holds after a run for the quarter.
WITH sessions AS (
    SELECT *, CAST(recitation_timestamp AS DATE) AS event_date
    FROM practice_log
    WHERE id IS NOT NULL AND recitation_timestamp IS NOT NULL
      AND CAST(recitation_timestamp AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
),
sizes AS (
    SELECT 'cleansed' AS table_name, count(*) AS row_count FROM sessions
    UNION ALL
    SELECT 'daily', count(*) FROM (SELECT DISTINCT user_id, mantra_name, event_date FROM sessions)
    UNION ALL
    SELECT 'summary', count(*) FROM (SELECT DISTINCT user_id, mantra_name FROM sessions)
),
totals AS (
    SELECT count(*) AS sessions,
           CAST(sum("count") AS BIGINT) AS total_count,
           CAST(sum(duration_minutes) AS BIGINT) AS total_duration_minutes,
           min(event_date) AS first_date,
           max(event_date) AS last_date
    FROM sessions
)
SELECT * FROM sizes, totals
