-- Each user's totals, favourite mantra and idle days at the end of the quarter.
WITH sessions AS (
    SELECT *, CAST(recitation_timestamp AS DATE) AS event_date
    FROM practice_log
    WHERE id IS NOT NULL AND recitation_timestamp IS NOT NULL
      AND user_id IS NOT NULL AND recitation_timestamp < TIMESTAMP '2024-04-01'
),
favourites AS (
    SELECT user_id, mantra_name AS favourite_mantra
    FROM sessions
    WHERE mantra_name IS NOT NULL
    GROUP BY user_id, mantra_name
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, mantra_name) = 1
)
SELECT user_id,
       count(*) AS sessions,
       count(DISTINCT event_date) AS days_active,
       count(DISTINCT mantra_name) AS mantras,
       CAST(sum("count") AS BIGINT) AS total_count,
       favourite_mantra,
       max(event_date) AS last_activity_date,
       CAST(DATE '2024-03-31' - max(event_date) AS INTEGER) AS days_idle,
       days_idle >= 14 AS lapsed
FROM sessions LEFT JOIN favourites USING (user_id)
GROUP BY user_id, favourite_mantra
