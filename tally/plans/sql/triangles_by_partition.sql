WITH g AS (
    SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst
    FROM friend_edges
    WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
),
p AS (SELECT src, dst, ('0x' || substr(md5(concat_ws(':', 42, src, dst)), 1, 8))::BIGINT % 4 AS part FROM g),
tp AS (
    SELECT a.part
    FROM p a JOIN p b ON a.dst = b.src AND b.part = a.part
    JOIN p c ON c.src = a.src AND c.dst = b.dst AND c.part = a.part
)
SELECT CAST(i.part AS INTEGER) AS part, CAST(count(tp.part) AS BIGINT) AS triangles
FROM range(4) i(part) LEFT JOIN tp ON tp.part = i.part
GROUP BY i.part
