-- Rows per date under whole-day bounds and under bounds that end at midnight.
WITH sessions AS (
    SELECT *, CAST(recitation_timestamp AS DATE) AS event_date
    FROM practice_log
    WHERE id IS NOT NULL AND recitation_timestamp IS NOT NULL
)
SELECT event_date,
       count(*) AS whole_day_rows,
       count(*) FILTER (recitation_timestamp = CAST(event_date AS TIMESTAMP)) AS literal_day_rows,
       count(*) FILTER (
           recitation_timestamp BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2024-03-31'
       ) AS literal_range_rows
FROM sessions
GROUP BY event_date
