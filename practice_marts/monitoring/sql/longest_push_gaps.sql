-- The twenty longest times between writes to the log.
WITH gaps AS (
    SELECT created_at AS gap_start, lead(created_at) OVER (ORDER BY created_at) AS gap_end
    FROM (SELECT DISTINCT created_at FROM practice_log WHERE created_at IS NOT NULL)
),
measured AS (
    SELECT *, date_diff('microsecond', gap_start, gap_end) / 1e6 / 3600 AS gap_hours
    FROM gaps
    WHERE gap_end IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY gap_hours DESC, gap_start) AS INTEGER) AS gap_rank,
       *,
       gap_hours >= 24 AS went_stale
FROM measured
ORDER BY gap_rank
LIMIT 20
