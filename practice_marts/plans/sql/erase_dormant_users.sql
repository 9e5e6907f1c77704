WITH dormant AS (
    SELECT user_id
    FROM practice_log
    WHERE user_id IS NOT NULL
    GROUP BY user_id
    HAVING max(greatest(recitation_timestamp, created_at, updated_at)) < TIMESTAMP '2024-02-01'
),
raw AS (
    SELECT *, CAST(recitation_timestamp AS DATE) AS event_date
    FROM practice_log
    WHERE user_id IN (SELECT user_id FROM dormant)
),
cleansed AS (
    SELECT * FROM raw WHERE id IS NOT NULL AND recitation_timestamp IS NOT NULL
),
daily AS (
    SELECT DISTINCT user_id, mantra_name, event_date FROM cleansed
)
SELECT 'raw.sessions' AS table_name,
       count(*) AS rows_erased,
       (SELECT count(*) FROM (SELECT DISTINCT event_date FROM raw)) AS dates_rewritten
FROM raw
UNION ALL
SELECT 'cleansed.sessions', count(*), count(DISTINCT event_date) FROM cleansed
UNION ALL
SELECT 'marts.daily', count(*), count(DISTINCT event_date) FROM daily
UNION ALL
SELECT 'marts.summary', count(*), NULL FROM (SELECT DISTINCT user_id, mantra_name FROM daily)
