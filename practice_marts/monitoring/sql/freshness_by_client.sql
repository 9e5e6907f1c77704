-- The freshness of the pulls per device type and application version.
WITH totals AS (
    SELECT nullif(lower(trim(device_type, ' ')), '') AS device,
           app_version,
           TIMESTAMP '2024-04-01 03:00:00' AS as_of,
           count(*) AS record_count,
           count(DISTINCT user_id) AS users,
           max(created_at) AS latest_record_time
    FROM api_extracts
    GROUP BY device, app_version
),
aged AS (
    SELECT *,
           date_diff('microsecond', latest_record_time, as_of) / 1e6 / 3600 AS hours_since_last
    FROM totals
)
SELECT device AS device_type, app_version,
       CASE WHEN record_count = 0 THEN 'empty'
            WHEN latest_record_time IS NULL THEN 'unknown'
            WHEN hours_since_last < 24 THEN 'fresh'
            ELSE 'stale'
       END AS status,
       record_count, users, latest_record_time, hours_since_last
FROM aged
