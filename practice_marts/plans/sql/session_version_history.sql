-- Every distinct version of each session, numbered, with the time until which it held.
WITH versions AS (
    SELECT DISTINCT *
    FROM (SELECT * FROM practice_log UNION ALL SELECT * FROM practice_batch)
    WHERE id IS NOT NULL
)
SELECT id,
       CAST(row_number() OVER in_order AS INTEGER) AS version,
       * EXCLUDE (id),
       lead(updated_at) OVER in_order AS valid_to,
       lead(id) OVER in_order IS NULL AS is_current
FROM versions
WINDOW in_order AS (
    PARTITION BY id
    ORDER BY updated_at NULLS FIRST, created_at NULLS FIRST,
             recitation_timestamp NULLS FIRST, "count" NULLS FIRST,
             duration_minutes NULLS FIRST, user_id NULLS FIRST,
             mantra_name NULLS FIRST, notes NULLS FIRST
)
