-- Per date, the sessions written after its last build.
WITH sessions AS (
    SELECT *, CAST(recitation_timestamp AS DATE) AS event_date
    FROM practice_log
    WHERE id IS NOT NULL AND recitation_timestamp IS NOT NULL
),
builds AS (
    SELECT event_date, max(started_at) AS last_built_at
    FROM (SELECT DISTINCT event_date FROM sessions)
    LEFT JOIN scheduled_runs ON event_date BETWEEN start_ds AND end_ds
    GROUP BY event_date
),
judged AS (
    SELECT *, (created_at <= last_built_at) IS NOT TRUE AS missed
    FROM sessions JOIN builds USING (event_date)
)
SELECT event_date, last_built_at,
       count(*) AS row_count,
       count(*) FILTER (missed) AS missed_rows,
       count(DISTINCT user_id) FILTER (missed) AS missed_users,
       missed_rows / row_count AS missed_share
FROM judged
GROUP BY event_date, last_built_at
