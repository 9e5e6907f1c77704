-- How each pulled session stands in the log.
WITH pulled AS (
    SELECT recitation_id, count(*) AS extract_rows, max(updated_at) AS extract_updated_at
    FROM api_extracts
    WHERE recitation_id IS NOT NULL
    GROUP BY recitation_id
),
pushed AS (
    SELECT id, count(*) AS log_rows, max(updated_at) AS log_updated_at
    FROM practice_log
    GROUP BY id
)
SELECT recitation_id,
       CASE WHEN id IS NULL THEN 'missing_in_log'
            WHEN extract_updated_at IS NOT DISTINCT FROM log_updated_at THEN 'in_step'
            WHEN log_updated_at IS NULL OR extract_updated_at > log_updated_at THEN 'log_behind'
            ELSE 'log_ahead'
       END AS finding,
       extract_rows,
       coalesce(log_rows, 0) AS log_rows,
       extract_updated_at,
       log_updated_at
FROM pulled LEFT JOIN pushed ON recitation_id = id
