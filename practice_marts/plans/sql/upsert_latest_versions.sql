-- The latest version of each session, and what the delivery did to it.
WITH arrivals AS (
    SELECT *, false AS delivered FROM practice_log
    UNION ALL
    SELECT *, true FROM practice_batch
),
latest AS (
    SELECT *, bool_and(delivered) OVER (PARTITION BY id) AS is_new
    FROM arrivals
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY updated_at DESC NULLS LAST, created_at DESC NULLS LAST,
                 recitation_timestamp DESC NULLS LAST, "count" DESC NULLS LAST,
                 duration_minutes DESC NULLS LAST, user_id DESC NULLS LAST,
                 mantra_name DESC NULLS LAST, notes DESC NULLS LAST, delivered
    ) = 1
)
SELECT * EXCLUDE (delivered, is_new),
       CASE WHEN is_new THEN 'inserted' WHEN delivered THEN 'updated' ELSE 'kept' END AS outcome
FROM latest
