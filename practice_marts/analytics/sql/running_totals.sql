-- Repetitions per user, mantra and active day, over seven days, and up to that day.
WITH sessions AS (
    SELECT *, CAST(recitation_timestamp AS DATE) AS event_date
    FROM practice_log
    WHERE id IS NOT NULL AND recitation_timestamp IS NOT NULL
),
days AS (
    SELECT user_id, mantra_name, event_date,
           CAST(sum(coalesce("count", 0)) AS BIGINT) AS day_count
    FROM sessions
    GROUP BY ALL
)
SELECT *,
       CAST(sum(day_count) OVER (
           so_far RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW
       ) AS BIGINT) AS count_7d,
       CAST(sum(day_count) OVER so_far AS BIGINT) AS count_to_date,
       count(*) OVER so_far AS days_to_date
FROM days
WINDOW so_far AS (PARTITION BY user_id, mantra_name ORDER BY event_date)
