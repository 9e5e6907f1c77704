-- Totals per date of the cleansed table as it stood at four times.
WITH sessions AS (
    SELECT *, CAST(recitation_timestamp AS DATE) AS event_date
    FROM practice_log
    WHERE id IS NOT NULL AND recitation_timestamp IS NOT NULL
),
read_times (as_of) AS (
    VALUES (TIMESTAMP '2024-01-01 00:00:00'), (TIMESTAMP '2024-02-01 03:05:00'),
           (TIMESTAMP '2024-02-20 12:00:00'), (TIMESTAMP '2024-05-01 00:00:00')
),
seen AS (
    SELECT *
    FROM read_times JOIN snapshot_commits ON committed_at <= as_of
    QUALIFY row_number() OVER (PARTITION BY as_of ORDER BY committed_at DESC, snapshot_id DESC) = 1
)
SELECT as_of, event_date, snapshot_id,
       count(*) AS row_count,
       CAST(sum("count") AS BIGINT) AS total_count
FROM seen JOIN sessions ON created_at <= committed_at
GROUP BY as_of, event_date, snapshot_id
