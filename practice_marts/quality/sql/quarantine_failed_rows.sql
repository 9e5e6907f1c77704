-- The rows with a null key, and all complete versions of a session but the latest.
WITH checked AS (
    SELECT *,
           CASE WHEN id IS NULL THEN 'null_id'
                WHEN recitation_timestamp IS NULL THEN 'null_recitation_timestamp'
                WHEN user_id IS NULL THEN 'null_user_id'
                WHEN mantra_name IS NULL THEN 'null_mantra_name'
           END AS reason
    FROM practice_log
),
complete AS (
    SELECT * EXCLUDE (reason) FROM checked WHERE reason IS NULL
)
SELECT * FROM checked WHERE reason IS NOT NULL
UNION ALL
SELECT *, 'duplicate_id'
FROM complete
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY updated_at DESC NULLS LAST, created_at DESC NULLS LAST,
             recitation_timestamp DESC NULLS LAST, "count" DESC NULLS LAST,
             duration_minutes DESC NULLS LAST, user_id DESC NULLS LAST,
             mantra_name DESC NULLS LAST, notes DESC NULLS LAST
) > 1
