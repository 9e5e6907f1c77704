-- The top-level fields and JSON types of the pushed messages.
WITH messages AS (
    SELECT message_id, received_at,
           CASE WHEN json_valid(payload) THEN
               CASE WHEN json_type(payload) = 'OBJECT' THEN payload END
           END AS body
    FROM (SELECT DISTINCT * FROM push_messages)
),
fields AS (
    SELECT message_id, received_at,
           entry.key AS field_name,
           CASE WHEN entry.type = 'VARCHAR' THEN 'string'
                WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(entry.type)
           END AS json_type
    FROM messages, json_each(body) AS entry
)
SELECT field_name, json_type,
       count(DISTINCT message_id) AS messages,
       min(received_at) AS first_seen,
       max(received_at) AS last_seen,
       field_name IN ('id', 'user_id', 'mantra_name', 'count', 'duration_minutes',
                      'recitation_timestamp', 'notes', 'created_at', 'updated_at') AS declared
FROM fields
GROUP BY field_name, json_type
