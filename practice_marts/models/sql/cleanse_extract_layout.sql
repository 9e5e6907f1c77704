-- The nightly pulls in the layout of the cleansed table.
SELECT recitation_id AS id, user_id, mantra_name,
       repetitions AS "count",
       CAST(NULL AS INTEGER) AS duration_minutes,
       event_timestamp AS recitation_timestamp,
       CAST(NULL AS VARCHAR) AS notes,
       created_at, updated_at
FROM api_extracts
WHERE recitation_id IS NOT NULL AND event_timestamp IS NOT NULL
