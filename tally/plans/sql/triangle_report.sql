WITH g AS (
    SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst
    FROM friend_edges
    WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
),
tri AS (
    SELECT a.src AS v1, a.dst AS v2, b.dst AS v3
    FROM g a JOIN g b ON a.dst = b.src JOIN g c ON c.src = a.src AND c.dst = b.dst
),
hc AS (SELECT row_id AS run, a, b, prime FROM hash_params WHERE family = 'color' AND row_id < 5),
tc AS (
    SELECT run,
           ((a * (((v1 % prime) + prime) % prime) + b) % prime) % 4 AS c1,
           ((a * (((v2 % prime) + prime) % prime) + b) % prime) % 4 AS c2,
           ((a * (((v3 % prime) + prime) % prime) + b) % prime) % 4 AS c3
    FROM tri, hc
),
runs AS (
    SELECT r.run, 16 * (SELECT count(*) FROM tc WHERE tc.run = r.run AND c1 = c2 AND c2 = c3) AS estimate
    FROM range(5) r(run)
),
p AS (SELECT src, dst, ('0x' || substr(md5(concat_ws(':', 42, src, dst)), 1, 8))::BIGINT % 4 AS part FROM g),
tp AS (
    SELECT a.part FROM p a JOIN p b ON a.dst = b.src AND b.part = a.part
    JOIN p c ON c.src = a.src AND c.dst = b.dst AND c.part = a.part
),
n AS (SELECT count(*) AS n FROM friend_edges)
SELECT 'color_median' AS method, CAST((SELECT n FROM n) AS BIGINT) AS n_edges, CAST(4 AS INTEGER) AS colors,
       CAST(5 AS INTEGER) AS runs, CAST((SELECT median(estimate) FROM runs) AS DOUBLE) AS triangles
UNION ALL
SELECT 'partition', CAST((SELECT n FROM n) AS BIGINT), 4, 1, CAST(16 * (SELECT count(*) FROM tp) AS DOUBLE)
UNION ALL
SELECT 'exact', CAST((SELECT n FROM n) AS BIGINT), 4, 1, CAST((SELECT count(*) FROM tri) AS DOUBLE)
