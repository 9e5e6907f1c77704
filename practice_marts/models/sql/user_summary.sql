-- The lifetime summary over all dates.
WITH sessions AS (
    SELECT *, CAST(recitation_timestamp AS DATE) AS event_date
    FROM practice_log
    WHERE id IS NOT NULL AND recitation_timestamp IS NOT NULL
),
daily AS (
    SELECT user_id, mantra_name, event_date,
           count(*) AS recitation_count,
           CAST(sum("count") AS BIGINT) AS total_count,
           CAST(sum(duration_minutes) AS BIGINT) AS total_duration_minutes
    FROM sessions
    GROUP BY user_id, mantra_name, event_date
)
SELECT user_id, mantra_name,
       count(DISTINCT event_date) AS days_active,
       count(*) AS total_sessions,
       CAST(sum(recitation_count) AS BIGINT) AS total_recitations,
       CAST(sum(total_count) AS BIGINT) AS total_count,
       CAST(sum(total_duration_minutes) AS BIGINT) AS total_duration_minutes,
       avg(total_duration_minutes) AS avg_session_duration,
       min(event_date) AS first_activity_date,
       max(event_date) AS last_activity_date,
       max(event_date) - min(event_date) + 1 AS days_span,
       TIMESTAMP '2024-04-01 03:00:00' AS processed_at
FROM daily
GROUP BY user_id, mantra_name
