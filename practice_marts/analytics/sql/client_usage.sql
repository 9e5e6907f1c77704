-- Weekly use per application version, from the last pulled row of each session.
WITH kept AS (
    SELECT *, CAST(date_trunc('week', event_timestamp) AS DATE) AS week_start
    FROM api_extracts
    WHERE recitation_id IS NOT NULL AND event_timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY recitation_id
        ORDER BY extracted_at DESC, updated_at DESC NULLS LAST, event_timestamp DESC,
                 app_version DESC NULLS LAST, user_id DESC NULLS LAST,
                 duration_seconds DESC NULLS LAST
    ) = 1
)
SELECT week_start, app_version,
       count(*) AS sessions,
       count(DISTINCT user_id) AS users,
       CAST(sum(duration_seconds) AS BIGINT) AS total_duration_seconds,
       count(*) / sum(count(*)) OVER (PARTITION BY week_start) AS session_share
FROM kept
GROUP BY week_start, app_version
