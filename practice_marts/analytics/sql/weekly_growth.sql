-- Each week's users, by whether they are new, were there the week before, or have come back.
WITH visits AS (
    SELECT DISTINCT user_id, CAST(date_trunc('week', recitation_timestamp) AS DATE) AS week_start
    FROM practice_log
    WHERE id IS NOT NULL AND user_id IS NOT NULL AND recitation_timestamp IS NOT NULL
),
judged AS (
    SELECT week_start,
           week_start = min(week_start) OVER (PARTITION BY user_id) AS is_first,
           (user_id, week_start - 7) IN (SELECT (user_id, week_start) FROM visits) AS came_before,
           (user_id, week_start + 7) IN (SELECT (user_id, week_start) FROM visits) AS comes_after
    FROM visits
)
SELECT week_start,
       count(*) AS active_users,
       count(*) FILTER (is_first) AS new_users,
       count(*) FILTER (came_before) AS retained_users,
       count(*) FILTER (NOT is_first AND NOT came_before) AS returned_users,
       CASE WHEN week_start + 13 <= DATE '2024-03-31'
            THEN count(*) FILTER (NOT comes_after) END AS absent_next_week
FROM judged
GROUP BY week_start
