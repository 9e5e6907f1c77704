-- Sessions by the days of lookback that a run at 03:00 needs to catch them.
WITH sessions AS (
    SELECT *, CAST(recitation_timestamp AS DATE) AS event_date
    FROM practice_log
    WHERE id IS NOT NULL AND recitation_timestamp IS NOT NULL
      AND created_at IS NOT NULL
),
delays AS (
    SELECT date_diff('microsecond', event_date + INTERVAL 27 HOUR, created_at) AS after_first_build
    FROM sessions
),
tallies AS (
    SELECT CAST(CASE WHEN after_first_build <= 0 THEN 0
                     ELSE (after_first_build - 1) // 86400000000 + 1
                END AS INTEGER) AS lookback_days,
           count(*) AS row_count
    FROM delays
    GROUP BY lookback_days
)
SELECT *, sum(row_count) OVER (ORDER BY lookback_days) / sum(row_count) OVER () AS covered_share
FROM tallies
