-- The daily groups that each snapshot adds or changes. A group never leaves a later snapshot.
WITH sessions AS (
    SELECT *, CAST(recitation_timestamp AS DATE) AS event_date
    FROM practice_log
    WHERE id IS NOT NULL AND recitation_timestamp IS NOT NULL
),
states AS (
    SELECT snapshot_id, committed_at, user_id, mantra_name, event_date,
           count(*) AS new_sessions,
           CAST(sum("count") AS BIGINT) AS new_count
    FROM snapshot_commits JOIN sessions ON created_at <= committed_at
    GROUP BY ALL
),
compared AS (
    SELECT *,
           lag(new_sessions) OVER in_order AS old_sessions,
           lag(new_count) OVER in_order AS old_count
    FROM states
    WINDOW in_order AS (
        PARTITION BY user_id, mantra_name, event_date ORDER BY committed_at, snapshot_id
    )
)
SELECT snapshot_id, user_id, mantra_name, event_date,
       CASE WHEN old_sessions IS NULL THEN 'added' ELSE 'changed' END AS change_type,
       old_sessions, new_sessions, old_count, new_count
FROM compared
WHERE old_sessions IS DISTINCT FROM new_sessions
