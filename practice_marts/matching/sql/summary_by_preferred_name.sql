-- The lifetime summary, with each name replaced by the most used one of its normal form.
WITH names AS (
    SELECT mantra_name,
           first_value(mantra_name) OVER (
               PARTITION BY trim(
                   regexp_replace(lower(nfc_normalize(mantra_name)), '[\t-\r\x{85}\pZ]+', ' ', 'g')
               )
               ORDER BY count(*) DESC, mantra_name
           ) AS preferred_name
    FROM practice_log
    WHERE mantra_name IS NOT NULL
    GROUP BY mantra_name
),
daily AS (
    SELECT user_id, preferred_name,
           CAST(recitation_timestamp AS DATE) AS event_date,
           count(*) AS recitation_count,
           CAST(sum("count") AS BIGINT) AS total_count,
           CAST(sum(duration_minutes) AS BIGINT) AS total_duration_minutes
    FROM practice_log LEFT JOIN names USING (mantra_name)
    WHERE id IS NOT NULL AND recitation_timestamp IS NOT NULL
    GROUP BY user_id, preferred_name, event_date
)
SELECT user_id,
       preferred_name AS mantra_name,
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
GROUP BY user_id, preferred_name
