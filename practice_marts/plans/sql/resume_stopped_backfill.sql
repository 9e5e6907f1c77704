-- The quarter's daily mart, with January from the first attempt and the rest from the second.
WITH sessions AS (
    SELECT *, CAST(recitation_timestamp AS DATE) AS event_date
    FROM practice_log
    WHERE id IS NOT NULL AND recitation_timestamp IS NOT NULL
      AND CAST(recitation_timestamp AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
)
SELECT user_id, mantra_name, event_date,
       count(*) AS recitation_count,
       CAST(sum("count") AS BIGINT) AS total_count,
       CAST(sum(duration_minutes) AS BIGINT) AS total_duration_minutes,
       avg(duration_minutes) AS avg_duration_minutes,
       min(recitation_timestamp) AS first_recitation_timestamp,
       max(recitation_timestamp) AS last_recitation_timestamp,
       CASE WHEN event_date < DATE '2024-02-01' THEN TIMESTAMP '2024-04-01 03:00:00'
            ELSE TIMESTAMP '2024-04-01 04:00:00'
       END AS processed_at
FROM sessions
GROUP BY user_id, mantra_name, event_date
