-- The latest pulled version of each session that the log has no equally late version of, with the
-- duration and the notes of the log's latest version.
WITH pulled AS (
    SELECT *
    FROM api_extracts
    WHERE recitation_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY recitation_id
        ORDER BY updated_at DESC NULLS LAST, created_at DESC NULLS LAST,
                 event_timestamp DESC NULLS LAST, repetitions DESC NULLS LAST,
                 user_id DESC NULLS LAST, mantra_name DESC NULLS LAST
    ) = 1
),
logged AS (
    SELECT *
    FROM practice_log
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY updated_at DESC NULLS LAST, created_at DESC NULLS LAST,
                 recitation_timestamp DESC NULLS LAST, "count" DESC NULLS LAST,
                 duration_minutes DESC NULLS LAST, user_id DESC NULLS LAST,
                 mantra_name DESC NULLS LAST, notes DESC NULLS LAST
    ) = 1
)
SELECT recitation_id AS id, pulled.user_id, pulled.mantra_name, repetitions AS "count",
       logged.duration_minutes, event_timestamp AS recitation_timestamp, logged.notes,
       pulled.created_at, pulled.updated_at
FROM pulled
LEFT JOIN logged ON logged.id = recitation_id
WHERE logged.id IS NULL
   OR pulled.updated_at > logged.updated_at
   OR (pulled.updated_at IS NOT NULL AND logged.updated_at IS NULL)
