-- Faults of the log per event date.
WITH dated AS (
    SELECT *,
           CAST(recitation_timestamp AS DATE) AS event_date,
           count(*) OVER (PARTITION BY id, CAST(recitation_timestamp AS DATE)) AS occurrences
    FROM practice_log
)
SELECT event_date,
       count(*) AS row_count,
       count(*) FILTER (id IS NULL) AS null_ids,
       count(*) FILTER (user_id IS NULL) AS null_user_ids,
       count(*) FILTER (mantra_name IS NULL) AS null_mantra_names,
       count(*) FILTER ("count" < 0) AS negative_counts,
       count(*) FILTER (duration_minutes < 0) AS negative_durations,
       count(DISTINCT id) FILTER (occurrences > 1) AS duplicate_ids
FROM dated
GROUP BY event_date
