-- The three tables per mantra, with the marts built with and without negative counts.
WITH variants AS (
    SELECT stage, table_name, stage <> 'prod_before' AND table_name <> 'cleansed' AS is_rebuilt
    FROM unnest(['dev', 'prod_before', 'prod_after']) AS stages (stage),
         unnest(['cleansed', 'daily', 'summary']) AS tables (table_name)
)
SELECT stage, table_name, mantra_name,
       CASE table_name
           WHEN 'cleansed' THEN count(*)
           WHEN 'daily' THEN count(DISTINCT (user_id, CAST(recitation_timestamp AS DATE)))
           ELSE count(DISTINCT (user_id, mantra_name)) END AS row_count,
       CAST(sum("count") AS BIGINT) AS total_count,
       CASE WHEN is_rebuilt THEN TIMESTAMP '2024-04-02 03:00:00'
            ELSE TIMESTAMP '2024-04-01 03:00:00' END AS built_at
FROM variants, practice_log
WHERE id IS NOT NULL AND recitation_timestamp IS NOT NULL
  AND NOT (is_rebuilt AND coalesce("count", 0) < 0)
GROUP BY stage, table_name, mantra_name, is_rebuilt
