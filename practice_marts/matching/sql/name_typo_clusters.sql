-- Clusters of spellings, found by comparing all pairs of similar length.
WITH RECURSIVE spellings AS (
    SELECT lower(trim(mantra_name, ' ')) AS spelling, count(*) AS row_count
    FROM practice_log
    WHERE trim(mantra_name, ' ') <> ''
    GROUP BY spelling
),
candidates AS (
    -- levenshtein counts bytes, and a code point has up to four.
    SELECT a.spelling AS longer, b.spelling AS shorter,
           length(a.spelling) - length(b.spelling) AS extra,
           unnest(generate_series(1, length(a.spelling))) AS place
    FROM spellings AS a
    JOIN spellings AS b ON length(a.spelling) - length(b.spelling) IN (0, 1)
    WHERE length(b.spelling) >= 5 AND levenshtein(a.spelling, b.spelling) <= 4
),
links AS (
    SELECT DISTINCT unnest([longer, shorter]) AS origin, unnest([shorter, longer]) AS neighbour
    FROM candidates
    WHERE left(longer, place - 1) = left(shorter, place - 1)
      AND substr(longer, place + 1) = substr(shorter, place + 1 - extra)
),
reachable AS (
    SELECT spelling, spelling AS member FROM spellings
    UNION
    SELECT spelling, neighbour FROM reachable JOIN links ON member = origin
)
SELECT own.spelling, own.row_count,
       first(member ORDER BY other.row_count DESC, member) AS cluster_name,
       count(*) AS cluster_size
FROM reachable
JOIN spellings AS own ON own.spelling = reachable.spelling
JOIN spellings AS other ON other.spelling = member
GROUP BY own.spelling, own.row_count
