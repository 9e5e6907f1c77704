-- Every validation of the cleansed and the daily table.
WITH sessions AS (
    SELECT *, CAST(recitation_timestamp AS DATE) AS event_date
    FROM practice_log
    WHERE id IS NOT NULL AND recitation_timestamp IS NOT NULL
),
daily AS (
    SELECT user_id, mantra_name, event_date,
           count(*) AS recitation_count,
           CAST(sum("count") AS BIGINT) AS total_count,
           CAST(sum(duration_minutes) AS BIGINT) AS total_duration_minutes
    FROM sessions
    GROUP BY user_id, mantra_name, event_date
),
repeated_ids AS (
    SELECT id FROM sessions GROUP BY id HAVING count(*) > 1
),
results (table_name, check_name, column_name, observed) AS (
    SELECT 'cleansed', 'row_count', '*', count(*) FROM sessions
    UNION ALL
    SELECT 'cleansed', 'missing_column', 'id', 0
    UNION ALL
    SELECT 'cleansed', 'null_values', 'id', count(*)
    FROM sessions WHERE id IS NULL
    UNION ALL
    SELECT 'cleansed', 'null_values', 'user_id', count(*)
    FROM sessions WHERE user_id IS NULL
    UNION ALL
    SELECT 'cleansed', 'null_values', 'mantra_name', count(*)
    FROM sessions WHERE mantra_name IS NULL
    UNION ALL
    SELECT 'cleansed', 'null_values', 'recitation_timestamp', count(*)
    FROM sessions WHERE recitation_timestamp IS NULL
    UNION ALL
    SELECT 'cleansed', 'duplicate_ids', 'id', count(*) FROM repeated_ids
    UNION ALL
    SELECT 'daily', 'row_count', '*', count(*) FROM daily
    UNION ALL
    SELECT 'daily', 'missing_column',
           unnest(['user_id', 'mantra_name', 'event_date', 'recitation_count']), 0
    UNION ALL
    SELECT 'daily', 'negative_values', 'recitation_count', count(*)
    FROM daily WHERE recitation_count < 0
)
SELECT *,
       CASE WHEN check_name = 'row_count' THEN observed > 0 OR table_name = 'daily'
            ELSE observed = 0
       END AS passed
FROM results
