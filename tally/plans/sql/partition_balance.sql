WITH g AS (
    SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst
    FROM friend_edges
    WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
),
p AS (SELECT ('0x' || substr(md5(concat_ws(':', 42, src, dst)), 1, 8))::BIGINT % 4 AS part FROM g)
SELECT CAST(i.part AS INTEGER) AS part, CAST(count(p.part) AS BIGINT) AS n_edges
FROM range(4) i(part) LEFT JOIN p ON p.part = i.part
GROUP BY i.part
