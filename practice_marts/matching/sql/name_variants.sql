-- Each name's normal form, and the most used name with that form.
WITH names AS (
    SELECT mantra_name,
           trim(regexp_replace(lower(nfc_normalize(mantra_name)), '[\t-\r\x{85}\pZ]+', ' ', 'g'))
               AS normal_name,
           count(*) AS row_count
    FROM practice_log
    WHERE mantra_name IS NOT NULL
    GROUP BY mantra_name
)
SELECT mantra_name, normal_name,
       first_value(mantra_name) OVER (variants ORDER BY row_count DESC, mantra_name)
           AS preferred_name,
       row_count,
       CAST(sum(row_count) OVER variants AS BIGINT) AS group_rows
FROM names
WINDOW variants AS (PARTITION BY normal_name)
