-- The daily mart of the log and the delivery; the dates that the delivery touches are newer.
WITH sessions AS (
    SELECT *, CAST(recitation_timestamp AS DATE) AS event_date
    FROM (SELECT * FROM practice_log UNION ALL SELECT * FROM practice_batch)
    WHERE id IS NOT NULL AND recitation_timestamp IS NOT NULL
),
delivered AS (
    SELECT *, CAST(recitation_timestamp AS DATE) AS event_date
    FROM practice_batch
    WHERE id IS NOT NULL AND recitation_timestamp IS NOT NULL
)
SELECT user_id, mantra_name, event_date,
       count(*) AS recitation_count,
       CAST(sum("count") AS BIGINT) AS total_count,
       CAST(sum(duration_minutes) AS BIGINT) AS total_duration_minutes,
       avg(duration_minutes) AS avg_duration_minutes,
       min(recitation_timestamp) AS first_recitation_timestamp,
       max(recitation_timestamp) AS last_recitation_timestamp,
       CASE WHEN event_date IN (SELECT event_date FROM delivered)
            THEN TIMESTAMP '2024-04-04 03:00:00'
            ELSE TIMESTAMP '2024-04-01 03:00:00'
       END AS processed_at
FROM sessions
GROUP BY user_id, mantra_name, event_date
