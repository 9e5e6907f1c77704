-- How far each week's distribution of values lies from that of the week before.
WITH written AS (
    SELECT *, CAST(date_trunc('week', created_at) AS DATE) AS week_start
    FROM practice_log
    WHERE created_at IS NOT NULL
),
numbers AS (
    SELECT 'count' AS measure, week_start, "count" AS number FROM written
    UNION ALL
    SELECT 'duration_minutes', week_start, duration_minutes FROM written
),
binned AS (
    SELECT measure, week_start,
           CASE WHEN number > 0 THEN length(bin(number)) ELSE sign(number) END AS bin
    FROM numbers
    UNION ALL
    SELECT 'start_hour', week_start, hour(recitation_timestamp) FROM written
),
histograms AS (
    SELECT measure, week_start, bin, count(*) AS n,
           count(*) / sum(count(*)) OVER (PARTITION BY measure, week_start) AS share
    FROM binned
    GROUP BY measure, week_start, bin
),
compared AS (
    SELECT coalesce(this.measure, previous.measure) AS measure,
           coalesce(this.week_start, previous.week_start + 7) AS week_start,
           CAST(sum(this.n) AS BIGINT) AS row_count,
           CAST(sum(previous.n) AS BIGINT) AS previous_rows,
           round(sum(abs(coalesce(this.share, 0) - coalesce(previous.share, 0))) / 2, 9) AS moved_share,
           count(*) AS bins
    FROM histograms AS this
    FULL JOIN histograms AS previous
        ON this.measure = previous.measure
       AND this.week_start = previous.week_start + 7
       AND this.bin IS NOT DISTINCT FROM previous.bin
    GROUP BY 1, 2
)
SELECT * EXCLUDE (bins),
       moved_share > 0.05 + sqrt(bins / least(row_count, previous_rows)) AS drifted
FROM compared
WHERE row_count IS NOT NULL AND previous_rows IS NOT NULL
