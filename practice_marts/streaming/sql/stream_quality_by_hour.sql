-- Volume and faults of the log per hour of writing.
SELECT date_trunc('hour', created_at) AS load_hour,
       count(*) AS row_count,
       max(created_at) AS latest_record_time,
       count(*) FILTER (
           id IS NULL OR user_id IS NULL OR mantra_name IS NULL OR recitation_timestamp IS NULL
       ) AS null_key_rows,
       count(*) FILTER ("count" < 0) AS negative_rows,
       count(*) FILTER (created_at >= recitation_timestamp + INTERVAL 24 HOUR) AS late_rows
FROM practice_log
GROUP BY load_hour
