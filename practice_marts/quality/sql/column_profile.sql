-- Exact figures for each column of the log.
WITH declared (column_name, is_text) AS (
    VALUES ('id', true), ('user_id', true), ('mantra_name', true), ('count', false),
           ('duration_minutes', false), ('recitation_timestamp', false), ('notes', true),
           ('created_at', false), ('updated_at', false)
),
tallies AS (
    SELECT column_name, cell, count(*) AS frequency
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM practice_log)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name, cell
)
SELECT column_name,
       CAST(coalesce(sum(frequency), 0) AS BIGINT) AS row_count,
       CAST(coalesce(sum(frequency) FILTER (cell IS NULL), 0) AS BIGINT) AS null_count,
       count(cell) AS distinct_count,
       coalesce(max(frequency) FILTER (cell IS NOT NULL), 0) AS top_frequency,
       CASE WHEN is_text THEN coalesce(max(frequency) FILTER (cell = ''), 0) END AS empty_count,
       CASE WHEN is_text THEN CAST(max(length(cell)) AS INTEGER) END AS max_length
FROM declared LEFT JOIN tallies USING (column_name)
GROUP BY column_name, is_text
