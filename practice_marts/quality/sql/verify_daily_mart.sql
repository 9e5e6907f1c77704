-- The daily groups in which the log differs from the latest versions of all sessions.
WITH logged AS (
    SELECT *, CAST(recitation_timestamp AS DATE) AS event_date
    FROM practice_log
    WHERE id IS NOT NULL AND recitation_timestamp IS NOT NULL
),
versions AS (
    SELECT *, CAST(recitation_timestamp AS DATE) AS event_date
    FROM (SELECT * FROM practice_log UNION ALL SELECT * FROM practice_batch)
    WHERE id IS NOT NULL AND recitation_timestamp IS NOT NULL
),
latest AS (
    SELECT *
    FROM versions
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY updated_at DESC NULLS LAST, created_at DESC NULLS LAST,
                 recitation_timestamp DESC NULLS LAST, "count" DESC NULLS LAST,
                 duration_minutes DESC NULLS LAST, user_id DESC NULLS LAST,
                 mantra_name DESC NULLS LAST, notes DESC NULLS LAST
    ) = 1
),
stored AS (
    SELECT user_id, mantra_name, event_date,
           count(*) AS sessions,
           CAST(sum("count") AS BIGINT) AS total
    FROM logged
    GROUP BY ALL
),
expected AS (
    SELECT user_id, mantra_name, event_date,
           count(*) AS sessions,
           CAST(sum("count") AS BIGINT) AS total
    FROM latest
    GROUP BY ALL
)
SELECT coalesce(s.user_id, e.user_id) AS user_id,
       coalesce(s.mantra_name, e.mantra_name) AS mantra_name,
       coalesce(s.event_date, e.event_date) AS event_date,
       CASE WHEN s.sessions IS NULL THEN 'missing'
            WHEN e.sessions IS NULL THEN 'extra'
            ELSE 'different'
       END AS finding,
       coalesce(s.sessions, 0) AS stored_sessions,
       coalesce(e.sessions, 0) AS expected_sessions,
       s.total AS stored_count,
       e.total AS expected_count
FROM stored AS s
FULL JOIN expected AS e
       ON s.user_id IS NOT DISTINCT FROM e.user_id
      AND s.mantra_name IS NOT DISTINCT FROM e.mantra_name
      AND s.event_date = e.event_date
WHERE s.sessions IS DISTINCT FROM e.sessions OR s.total IS DISTINCT FROM e.total
