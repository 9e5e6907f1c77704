-- Per date, how rebuilding from the log and the delivery would change the roll-up of the log.
WITH groups AS (
    SELECT CAST(recitation_timestamp AS DATE) AS event_date,
           count(*) FILTER (NOT delivered) AS stored_sessions,
           count(*) FILTER (delivered) AS more_sessions,
           coalesce(sum("count") FILTER (delivered), 0) AS more_count
    FROM (
        SELECT *, false AS delivered FROM practice_log
        UNION ALL
        SELECT *, true FROM practice_batch
    )
    WHERE id IS NOT NULL AND recitation_timestamp IS NOT NULL
    GROUP BY user_id, mantra_name, event_date
)
SELECT event_date,
       count(*) FILTER (stored_sessions = 0) AS added_groups,
       count(*) FILTER (stored_sessions > 0) AS changed_groups,
       CAST(0 AS BIGINT) AS removed_groups,
       CAST(sum(more_sessions) AS BIGINT) AS sessions_change,
       CAST(sum(more_count) AS BIGINT) AS count_change
FROM groups
WHERE more_sessions > 0
GROUP BY event_date
