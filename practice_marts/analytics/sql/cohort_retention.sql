-- Active users per cohort and number of weeks since it began.
WITH sessions AS (
    SELECT *, CAST(recitation_timestamp AS DATE) AS event_date
    FROM practice_log
    WHERE id IS NOT NULL AND recitation_timestamp IS NOT NULL
      AND user_id IS NOT NULL
),
weeks AS (
    SELECT user_id, CAST(date_trunc('week', event_date) AS DATE) AS week FROM sessions
),
members AS (
    SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY user_id
),
cohorts AS (
    SELECT cohort_week, count(*) AS cohort_users FROM members GROUP BY cohort_week
)
SELECT cohort_week,
       CAST((week - cohort_week) // 7 AS INTEGER) AS week_offset,
       cohort_users,
       count(DISTINCT user_id) AS active_users,
       active_users / cohort_users AS retention
FROM weeks JOIN members USING (user_id) JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week_offset, cohort_users
