WITH g AS (
    SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst
    FROM friend_edges
    WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
),
tri AS (
    SELECT a.src AS v1, a.dst AS v2, b.dst AS v3
    FROM g a JOIN g b ON a.dst = b.src JOIN g c ON c.src = a.src AND c.dst = b.dst
)
SELECT CAST(count(*) AS BIGINT) AS triangles FROM tri
