-- Each message once, with its status and, if it is loaded, its session.
WITH messages AS (
    SELECT message_id, received_at,
           CASE WHEN json_valid(payload) THEN
               CASE WHEN json_type(payload) = 'OBJECT' THEN payload END
           END AS body
    FROM (SELECT DISTINCT * FROM push_messages)
),
formats AS (
    SELECT '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?'
           AS iso_time
),
typed AS (
    SELECT message_id, received_at, body,
           body ->> '$.id' AS id,
           body ->> '$.user_id' AS user_id,
           body ->> '$.mantra_name' AS mantra_name,
           CASE WHEN json_type(body, '$.count') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(body ->> '$.count' AS INTEGER) END AS "count",
           CASE WHEN json_type(body, '$.duration_minutes') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(body ->> '$.duration_minutes' AS INTEGER) END AS duration_minutes,
           CASE WHEN regexp_full_match(body ->> '$.recitation_timestamp', iso_time)
                THEN TRY_CAST(body ->> '$.recitation_timestamp' AS TIMESTAMP)
           END AS recitation_timestamp,
           body ->> '$.notes' AS notes,
           CASE WHEN regexp_full_match(body ->> '$.created_at', iso_time)
                THEN TRY_CAST(body ->> '$.created_at' AS TIMESTAMP)
           END AS created_at,
           CASE WHEN regexp_full_match(body ->> '$.updated_at', iso_time)
                THEN TRY_CAST(body ->> '$.updated_at' AS TIMESTAMP)
           END AS updated_at
    FROM messages, formats
),
judged AS (
    SELECT *,
           CASE WHEN body IS NULL THEN 'malformed'
                WHEN "count" IS NULL AND json_type(body, '$.count') <> 'NULL'
                  OR duration_minutes IS NULL AND json_type(body, '$.duration_minutes') <> 'NULL'
                  OR recitation_timestamp IS NULL
                     AND json_type(body, '$.recitation_timestamp') <> 'NULL'
                  OR created_at IS NULL AND json_type(body, '$.created_at') <> 'NULL'
                  OR updated_at IS NULL AND json_type(body, '$.updated_at') <> 'NULL'
                THEN 'bad_value'
                ELSE 'loaded'
           END AS status
    FROM typed
)
SELECT message_id, status, * EXCLUDE (message_id, status, received_at, body)
FROM judged
WHERE status = 'loaded'
UNION ALL BY NAME
SELECT message_id, status FROM judged WHERE status <> 'loaded'
