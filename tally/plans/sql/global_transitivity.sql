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
t AS (SELECT count(*) AS triangles FROM tri),
w AS (SELECT coalesce(sum(degree * (degree - 1) / 2), 0) AS wedges FROM deg)
SELECT CAST(t.triangles AS BIGINT) AS triangles, CAST(w.wedges AS BIGINT) AS wedges,
       CASE WHEN w.wedges > 0 THEN 3.0 * t.triangles / w.wedges END AS transitivity
FROM t, w
