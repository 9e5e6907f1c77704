-- Daily totals as the last run that covers each date saw them.
WITH sessions AS (
    SELECT *, CAST(recitation_timestamp AS DATE) AS event_date
    FROM practice_log
    WHERE id IS NOT NULL AND recitation_timestamp IS NOT NULL
),
last_runs AS (
    SELECT event_date, run_id, started_at
    FROM (SELECT DISTINCT event_date FROM sessions)
    JOIN scheduled_runs ON event_date BETWEEN start_ds AND end_ds
    QUALIFY row_number() OVER (PARTITION BY event_date ORDER BY started_at DESC, run_id DESC) = 1
)
SELECT user_id, mantra_name, event_date,
       count(*) AS recitation_count,
       CAST(sum("count") AS BIGINT) AS total_count,
       CAST(sum(duration_minutes) AS BIGINT) AS total_duration_minutes,
       run_id,
       started_at AS processed_at
FROM sessions JOIN last_runs USING (event_date)
WHERE created_at <= started_at
GROUP BY user_id, mantra_name, event_date, run_id, started_at
