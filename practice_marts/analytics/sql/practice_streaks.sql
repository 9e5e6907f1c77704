-- The longest and the current run of consecutive days per user and mantra.
WITH sessions AS (
    SELECT *, CAST(recitation_timestamp AS DATE) AS event_date
    FROM practice_log
    WHERE id IS NOT NULL AND recitation_timestamp IS NOT NULL
      AND user_id IS NOT NULL AND mantra_name IS NOT NULL
),
dates AS (
    SELECT DISTINCT user_id, mantra_name, event_date,
           dense_rank() OVER (PARTITION BY user_id, mantra_name ORDER BY event_date) AS position
    FROM sessions
    WHERE event_date <= DATE '2024-03-31'
),
runs AS (
    SELECT user_id, mantra_name,
           count(*) AS days, min(event_date) AS first_day, max(event_date) AS last_day
    FROM dates
    GROUP BY user_id, mantra_name, event_date - CAST(position AS INTEGER)
)
SELECT user_id, mantra_name,
       count(*) AS streaks,
       max(days) AS longest_days,
       first(first_day ORDER BY days DESC, first_day) AS longest_start,
       coalesce(max(days) FILTER (last_day = DATE '2024-03-31'), 0) AS current_days
FROM runs
GROUP BY user_id, mantra_name
