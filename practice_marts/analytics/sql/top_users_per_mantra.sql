-- The ten users with the most repetitions of each mantra.
WITH sessions AS (
    SELECT *, CAST(recitation_timestamp AS DATE) AS event_date
    FROM practice_log
    WHERE id IS NOT NULL AND recitation_timestamp IS NOT NULL
      AND user_id IS NOT NULL AND mantra_name IS NOT NULL
),
totals AS (
    SELECT mantra_name, user_id,
           CAST(sum("count") AS BIGINT) AS total_count,
           count(DISTINCT event_date) AS days_active
    FROM sessions
    GROUP BY mantra_name, user_id
    HAVING count("count") > 0
)
SELECT mantra_name,
       CAST(row_number() OVER by_total AS INTEGER) AS place,
       user_id, total_count, days_active
FROM totals
WINDOW by_total AS (PARTITION BY mantra_name ORDER BY total_count DESC, user_id)
QUALIFY place <= 10
