-- Each user's sessions, split wherever two starts lie more than 30 minutes apart.
WITH sessions AS (
    SELECT *, CAST(recitation_timestamp AS DATE) AS event_date
    FROM practice_log
    WHERE id IS NOT NULL AND recitation_timestamp IS NOT NULL
      AND user_id IS NOT NULL
),
pauses AS (
    SELECT *, recitation_timestamp - lag(recitation_timestamp) OVER in_order AS pause
    FROM sessions
    WINDOW in_order AS (PARTITION BY user_id ORDER BY recitation_timestamp)
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER in_order AS sitting
    FROM pauses
    WINDOW in_order AS (PARTITION BY user_id ORDER BY recitation_timestamp)
)
SELECT user_id,
       min(recitation_timestamp) AS first_start,
       max(recitation_timestamp) AS last_start,
       count(*) AS sessions,
       CAST(sum("count") AS BIGINT) AS total_count
FROM numbered
GROUP BY user_id, sitting
