-- The freshness of the log at two times.
WITH totals AS (
    SELECT unnest([TIMESTAMP '2024-04-01 03:00:00', TIMESTAMP '2024-04-02 03:00:00']) AS as_of,
           count(*) AS record_count,
           max(created_at) AS latest_record_time
    FROM practice_log
),
aged AS (
    SELECT *,
           date_diff('microsecond', latest_record_time, as_of) / 1e6 / 3600 AS hours_since_last
    FROM totals
)
SELECT as_of,
       CASE WHEN record_count = 0 THEN 'empty'
            WHEN latest_record_time IS NULL THEN 'unknown'
            WHEN hours_since_last < 24 THEN 'fresh'
            ELSE 'stale'
       END AS status,
       record_count, latest_record_time, hours_since_last
FROM aged
