-- The ids with several rows.
WITH sessions AS (
    SELECT *, CAST(recitation_timestamp AS DATE) AS event_date
    FROM practice_log
    WHERE id IS NOT NULL AND recitation_timestamp IS NOT NULL
),
versions AS (
    SELECT id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM sessions) GROUP BY id
)
SELECT id,
       count(*) AS row_count,
       distinct_rows,
       count(DISTINCT event_date) AS distinct_dates,
       min(event_date) AS first_date,
       max(event_date) AS last_date
FROM sessions JOIN versions USING (id)
GROUP BY id, distinct_rows
HAVING count(*) > 1
