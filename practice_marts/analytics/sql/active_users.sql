-- Distinct users in the 1, 7 and 28 days up to each active date.
WITH sessions AS (
    SELECT *, CAST(recitation_timestamp AS DATE) AS event_date
    FROM practice_log
    WHERE id IS NOT NULL AND recitation_timestamp IS NOT NULL
      AND user_id IS NOT NULL
),
visits AS (
    SELECT DISTINCT user_id, event_date AS visited,
           min(event_date) OVER (PARTITION BY user_id) AS joined
    FROM sessions
)
SELECT event_date,
       count(DISTINCT user_id) FILTER (visited = event_date) AS users_1d,
       count(DISTINCT user_id) FILTER (visited > event_date - 7) AS users_7d,
       count(DISTINCT user_id) AS users_28d,
       count(DISTINCT user_id) FILTER (joined = event_date) AS new_users,
       users_1d / users_28d AS stickiness
FROM (SELECT DISTINCT event_date FROM sessions)
JOIN visits ON visited BETWEEN event_date - 27 AND event_date
GROUP BY event_date
