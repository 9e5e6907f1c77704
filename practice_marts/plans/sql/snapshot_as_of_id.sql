-- The summary in each snapshot.
WITH sessions AS (
    SELECT *, CAST(recitation_timestamp AS DATE) AS event_date
    FROM practice_log
    WHERE id IS NOT NULL AND recitation_timestamp IS NOT NULL
)
SELECT snapshot_id, user_id, mantra_name,
       count(DISTINCT event_date) AS days_active,
       count(*) AS total_recitations,
       CAST(sum("count") AS BIGINT) AS total_count,
       max(event_date) AS last_activity_date
FROM snapshot_commits JOIN sessions ON created_at <= committed_at
GROUP BY snapshot_id, user_id, mantra_name
