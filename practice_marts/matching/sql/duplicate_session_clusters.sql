-- Clusters of ids, found as the transitive closure of all linked pairs.
WITH RECURSIVE links AS (
    SELECT DISTINCT a.id AS origin, b.id AS neighbour
    FROM practice_log AS a
    JOIN practice_log AS b USING (user_id, mantra_name, recitation_timestamp)
    WHERE a.id <> b.id AND a.id <> '' AND b.id <> ''
),
reachable AS (
    SELECT origin AS id, origin AS member FROM links
    UNION
    SELECT id, neighbour FROM reachable JOIN links ON member = origin
)
SELECT id, min(member) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY id
