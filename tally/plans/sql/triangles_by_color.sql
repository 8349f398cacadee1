WITH g AS (
    SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst
    FROM friend_edges
    WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
),
tri AS (
    SELECT a.src AS v1, a.dst AS v2, b.dst AS v3
    FROM g a JOIN g b ON a.dst = b.src JOIN g c ON c.src = a.src AND c.dst = b.dst
),
hc AS (SELECT run, a, b, prime FROM (SELECT row_id AS run, a, b, prime FROM hash_params WHERE family = 'color' AND row_id < 5)),
tc AS (
    SELECT run,
           ((a * (((v1 % prime) + prime) % prime) + b) % prime) % 4 AS c1,
           ((a * (((v2 % prime) + prime) % prime) + b) % prime) % 4 AS c2,
           ((a * (((v3 % prime) + prime) % prime) + b) % prime) % 4 AS c3
    FROM tri, hc
)
SELECT CAST(i.color AS INTEGER) AS color,
       CAST((SELECT count(*) FROM tc WHERE run = 0 AND c1 = i.color AND c2 = i.color AND c3 = i.color) AS BIGINT) AS triangles
FROM range(4) i(color)
