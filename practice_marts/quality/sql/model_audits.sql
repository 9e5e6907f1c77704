-- The audits and grain checks of the three models.
WITH sessions AS (
    SELECT *, CAST(recitation_timestamp AS DATE) AS event_date
    FROM practice_log
    WHERE id IS NOT NULL AND recitation_timestamp IS NOT NULL
),
daily AS (
    SELECT DISTINCT user_id, mantra_name, event_date FROM sessions
),
summary AS (
    SELECT DISTINCT user_id, mantra_name FROM daily
),
repeated_ids AS (
    SELECT id FROM sessions GROUP BY id HAVING count(*) > 1
),
results (table_name, audit, column_name, failures) AS (
    SELECT 'cleansed', 'not_null', 'id', count(*)
    FROM sessions WHERE id IS NULL
    UNION ALL
    SELECT 'cleansed', 'not_null', 'user_id', count(*)
    FROM sessions WHERE user_id IS NULL
    UNION ALL
    SELECT 'cleansed', 'not_null', 'mantra_name', count(*)
    FROM sessions WHERE mantra_name IS NULL
    UNION ALL
    SELECT 'cleansed', 'not_null', 'recitation_timestamp', count(*)
    FROM sessions WHERE recitation_timestamp IS NULL
    UNION ALL
    SELECT 'cleansed', 'unique_values', 'id', count(*) FROM repeated_ids
    UNION ALL
    SELECT 'cleansed', 'grain', '*', count(*)
    FROM (SELECT 1 FROM sessions GROUP BY id, recitation_timestamp HAVING count(*) > 1)
    UNION ALL
    SELECT 'daily', 'not_null', 'user_id', count(*)
    FROM daily WHERE user_id IS NULL
    UNION ALL
    SELECT 'daily', 'not_null', 'mantra_name', count(*)
    FROM daily WHERE mantra_name IS NULL
    UNION ALL
    SELECT 'daily', 'not_null', 'event_date', count(*)
    FROM daily WHERE event_date IS NULL
    UNION ALL
    SELECT 'daily', 'grain', '*', count(*)
    FROM (SELECT 1 FROM daily GROUP BY user_id, mantra_name, event_date HAVING count(*) > 1)
    UNION ALL
    SELECT 'summary', 'not_null', 'user_id', count(*)
    FROM summary WHERE user_id IS NULL
    UNION ALL
    SELECT 'summary', 'not_null', 'mantra_name', count(*)
    FROM summary WHERE mantra_name IS NULL
    UNION ALL
    SELECT 'summary', 'grain', '*', count(*)
    FROM (SELECT 1 FROM summary GROUP BY user_id, mantra_name HAVING count(*) > 1)
)
SELECT *, failures = 0 AS passed FROM results
