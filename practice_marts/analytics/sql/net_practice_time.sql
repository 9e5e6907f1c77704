-- Each user's practice time, found by sweeping over the starts and ends of their sessions.
WITH sessions AS (
    SELECT *, CAST(recitation_timestamp AS DATE) AS event_date
    FROM practice_log
    WHERE id IS NOT NULL AND recitation_timestamp IS NOT NULL
      AND user_id IS NOT NULL AND duration_minutes > 0
),
edges AS (
    SELECT user_id, recitation_timestamp AS moment, 1 AS step FROM sessions
    UNION ALL
    SELECT user_id, recitation_timestamp + to_minutes(duration_minutes), -1 FROM sessions
),
sweep AS (
    SELECT user_id,
           sum(sum(step)) OVER in_order AS open_sessions,
           date_diff('microsecond', moment, lead(moment) OVER in_order) AS until_next
    FROM edges
    GROUP BY user_id, moment
    WINDOW in_order AS (PARTITION BY user_id ORDER BY moment)
),
net AS (
    SELECT user_id,
           count(*) FILTER (open_sessions = 0) AS blocks,
           sum(until_next) FILTER (open_sessions > 0) / 1e6 / 60 AS net_minutes
    FROM sweep
    GROUP BY user_id
)
SELECT user_id,
       count(*) AS sessions,
       CAST(sum(duration_minutes) AS BIGINT) AS logged_minutes,
       blocks, net_minutes
FROM sessions JOIN net USING (user_id)
GROUP BY user_id, blocks, net_minutes
