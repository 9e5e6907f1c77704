-- The snapshots that were in force at the horizon or later, with their rows, and the others.
WITH judged AS (
    SELECT *, coalesce(lead(committed_at) OVER (ORDER BY committed_at, snapshot_id)
                       > TIMESTAMP '2024-02-20 12:00:00', true) AS is_kept
    FROM snapshot_commits
)
SELECT snapshot_id, committed_at,
       CASE WHEN is_kept THEN 'kept' ELSE 'expired' END AS status,
       CASE WHEN is_kept THEN count(id) END AS row_count,
       CASE WHEN is_kept THEN CAST(sum("count") AS BIGINT) END AS total_count
FROM judged
LEFT JOIN practice_log
    ON created_at <= committed_at AND id IS NOT NULL AND recitation_timestamp IS NOT NULL
GROUP BY snapshot_id, committed_at, is_kept
