-- Daily totals of the latest version of each session.
WITH versions AS (
    SELECT *, CAST(recitation_timestamp AS DATE) AS event_date
    FROM (SELECT * FROM practice_log UNION ALL SELECT * FROM practice_batch)
    WHERE id IS NOT NULL AND recitation_timestamp IS NOT NULL
),
sessions AS (
    SELECT *
    FROM versions
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY updated_at DESC NULLS LAST, created_at DESC NULLS LAST,
                 recitation_timestamp DESC NULLS LAST, "count" DESC NULLS LAST,
                 duration_minutes DESC NULLS LAST, user_id DESC NULLS LAST,
                 mantra_name DESC NULLS LAST, notes DESC NULLS LAST
    ) = 1
)
SELECT user_id, mantra_name, event_date,
       count(*) AS recitation_count,
       CAST(sum("count") AS BIGINT) AS total_count,
       CAST(sum(duration_minutes) AS BIGINT) AS total_duration_minutes
FROM sessions
GROUP BY user_id, mantra_name, event_date
