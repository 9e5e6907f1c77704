-- The untyped import, typed, with the names of the columns that could not be read.
WITH formats AS (
    SELECT '[+-]?[0-9]+' AS whole_number,
           '[0-9]{4}-[0-9]{2}-[0-9]{2}'
               || '([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?)?' AS date_or_time
),
typed AS (
    SELECT practice_text.*,
           CASE WHEN regexp_full_match(trim("count", ' '), whole_number)
                THEN TRY_CAST(trim("count", ' ') AS INTEGER)
           END AS typed_count,
           CASE WHEN regexp_full_match(trim(duration_minutes, ' '), whole_number)
                THEN TRY_CAST(trim(duration_minutes, ' ') AS INTEGER)
           END AS typed_duration_minutes,
           CASE WHEN regexp_full_match(trim(recitation_timestamp, ' '), date_or_time)
                THEN TRY_CAST(trim(recitation_timestamp, ' ') AS TIMESTAMP)
           END AS typed_recitation_timestamp,
           CASE WHEN regexp_full_match(trim(created_at, ' '), date_or_time)
                THEN TRY_CAST(trim(created_at, ' ') AS TIMESTAMP)
           END AS typed_created_at,
           CASE WHEN regexp_full_match(trim(updated_at, ' '), date_or_time)
                THEN TRY_CAST(trim(updated_at, ' ') AS TIMESTAMP)
           END AS typed_updated_at
    FROM practice_text, formats
)
SELECT id, user_id, mantra_name,
       typed_count AS "count",
       typed_duration_minutes AS duration_minutes,
       typed_recitation_timestamp AS recitation_timestamp,
       notes,
       typed_created_at AS created_at,
       typed_updated_at AS updated_at,
       concat_ws(
           ',',
           CASE WHEN typed."count" IS NOT NULL AND typed_count IS NULL
                THEN 'count' END,
           CASE WHEN typed.duration_minutes IS NOT NULL AND typed_duration_minutes IS NULL
                THEN 'duration_minutes' END,
           CASE WHEN typed.recitation_timestamp IS NOT NULL AND typed_recitation_timestamp IS NULL
                THEN 'recitation_timestamp' END,
           CASE WHEN typed.created_at IS NOT NULL AND typed_created_at IS NULL
                THEN 'created_at' END,
           CASE WHEN typed.updated_at IS NOT NULL AND typed_updated_at IS NULL
                THEN 'updated_at' END
       ) AS bad_columns
FROM typed
