-- Rows written per calendar day against the median of the seven days before.
WITH counts AS (
    SELECT CAST(created_at AS DATE) AS load_date, count(*) AS written
    FROM practice_log
    WHERE created_at IS NOT NULL
    GROUP BY load_date
),
calendar AS (
    SELECT CAST(unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY)) AS DATE)
           AS load_date
    FROM counts
),
filled AS (
    SELECT load_date, coalesce(written, 0) AS row_count
    FROM calendar LEFT JOIN counts USING (load_date)
),
compared AS (
    SELECT *,
           CASE WHEN count(*) OVER week_before = 7
                THEN quantile_disc(row_count, 0.5) OVER week_before
           END AS baseline
    FROM filled
    WINDOW week_before AS (ORDER BY load_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT *,
       CASE WHEN baseline IS NULL THEN 'unknown'
            WHEN row_count < baseline / 2 THEN 'low'
            WHEN row_count > baseline * 2 THEN 'high'
            ELSE 'normal'
       END AS alert
FROM compared
