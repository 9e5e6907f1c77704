-- Activity per mantra by day, week and month.
WITH sessions AS (
    SELECT *, CAST(recitation_timestamp AS DATE) AS event_date
    FROM practice_log
    WHERE id IS NOT NULL AND recitation_timestamp IS NOT NULL
)
SELECT period,
       CAST(date_trunc(period, event_date) AS DATE) AS period_start,
       mantra_name,
       count(*) AS sessions,
       count(DISTINCT user_id) AS users,
       CAST(sum("count") AS BIGINT) AS total_count,
       CAST(sum(duration_minutes) AS BIGINT) AS total_duration_minutes,
       avg(duration_minutes) AS avg_duration_minutes
FROM sessions, (VALUES ('day'), ('week'), ('month')) AS periods (period)
GROUP BY period, period_start, mantra_name
