WITH g AS (
    SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst
    FROM friend_edges
    WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
),
deg AS (
    SELECT vertex, count(*) AS degree
    FROM (SELECT src AS vertex FROM g UNION ALL SELECT dst FROM g)
    GROUP BY vertex
),
tri AS (
    SELECT a.src AS v1, a.dst AS v2, b.dst AS v3
    FROM g a JOIN g b ON a.dst = b.src JOIN g c ON c.src = a.src AND c.dst = b.dst
),
hits AS (SELECT v1 AS vertex FROM tri UNION ALL SELECT v2 FROM tri UNION ALL SELECT v3 FROM tri),
per AS (
    SELECT d.vertex, d.degree, count(h.vertex) AS triangles
    FROM deg d LEFT JOIN hits h ON h.vertex = d.vertex
    GROUP BY d.vertex, d.degree
)
SELECT vertex, CAST(degree AS BIGINT) AS degree, CAST(triangles AS BIGINT) AS triangles,
       CASE WHEN degree >= 2 THEN triangles / (degree * (degree - 1) / 2.0) END AS clustering
FROM per
