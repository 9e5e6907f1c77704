-- The freshness of the log at the start of each run.
WITH totals AS (
    SELECT run_id, started_at,
           count(created_at) AS record_count,
           max(created_at) AS latest_record_time
    FROM scheduled_runs LEFT JOIN practice_log ON created_at <= started_at
    GROUP BY run_id, started_at
),
aged AS (
    SELECT *,
           date_diff('microsecond', latest_record_time, started_at) / 1e6 / 3600 AS hours_since_last
    FROM totals
)
SELECT run_id, started_at,
       CASE WHEN record_count = 0 THEN 'empty'
            WHEN latest_record_time IS NULL THEN 'unknown'
            WHEN hours_since_last < 24 THEN 'fresh'
            ELSE 'stale'
       END AS status,
       record_count, latest_record_time, hours_since_last
FROM aged
