-- Stretches of dates that have sessions and that no run covers.
WITH sessions AS (
    SELECT *, CAST(recitation_timestamp AS DATE) AS event_date
    FROM practice_log
    WHERE id IS NOT NULL AND recitation_timestamp IS NOT NULL
),
missing AS (
    SELECT event_date, count(*) AS day_rows
    FROM sessions
    WHERE NOT EXISTS (SELECT 1 FROM scheduled_runs WHERE event_date BETWEEN start_ds AND end_ds)
    GROUP BY event_date
),
stretches AS (
    SELECT *, event_date - CAST(row_number() OVER (ORDER BY event_date) AS INTEGER) AS stretch
    FROM missing
)
SELECT min(event_date) AS start_date,
       max(event_date) AS end_date,
       count(*) AS days,
       CAST(sum(day_rows) AS BIGINT) AS row_count
FROM stretches
GROUP BY stretch
