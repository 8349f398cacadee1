WITH g AS (
    SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst
    FROM friend_edges
    WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
),
e AS (SELECT src, dst, ('0x' || substr(md5(concat_ws(':', 42, src, dst)), 1, 8))::BIGINT AS head FROM g),
tri AS (
    SELECT a.src AS v1, a.dst AS v2, b.dst AS v3, a.head AS h12, b.head AS h23, c.head AS h13
    FROM e a JOIN e b ON a.dst = b.src JOIN e c ON c.src = a.src AND c.dst = b.dst
),
h AS (SELECT a, b, prime FROM hash_params WHERE family = 'color' AND row_id = 0),
hv AS (
    SELECT h12, h23, h13,
           (a * (((v1 % prime) + prime) % prime) + b) % prime AS x1,
           (a * (((v2 % prime) + prime) % prime) + b) % prime AS x2,
           (a * (((v3 % prime) + prime) % prime) + b) % prime AS x3
    FROM tri, h
),
cs AS (SELECT unnest([1, 2, 4, 8]) AS c),
exact AS (SELECT count(*) AS t FROM tri),
est AS (
    SELECT 'color' AS method, c,
           c * c * (SELECT count(*) FROM hv WHERE x1 % c = x2 % c AND x2 % c = x3 % c) AS estimate
    FROM cs
    UNION ALL
    SELECT 'partition', c,
           c * c * (SELECT count(*) FROM hv WHERE h12 % c = h23 % c AND h23 % c = h13 % c)
    FROM cs
)
SELECT method, CAST(c AS INTEGER) AS colors, CAST(estimate AS BIGINT) AS estimate,
       CAST((SELECT t FROM exact) AS BIGINT) AS exact,
       CASE WHEN (SELECT t FROM exact) <> 0 THEN (estimate - (SELECT t FROM exact)) / (SELECT t FROM exact) END AS rel_error
FROM est
