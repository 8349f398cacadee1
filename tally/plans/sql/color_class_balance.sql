WITH g AS (
    SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst
    FROM friend_edges
    WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
),
h AS (SELECT a, b, prime FROM hash_params WHERE family = 'color' AND row_id = 0),
v AS (SELECT src AS vertex FROM g UNION SELECT dst FROM g),
vc AS (SELECT ((a * (((vertex % prime) + prime) % prime) + b) % prime) % 4 AS color FROM v, h),
ec AS (
    SELECT ((a * (((src % prime) + prime) % prime) + b) % prime) % 4 AS cs,
           ((a * (((dst % prime) + prime) % prime) + b) % prime) % 4 AS cd
    FROM g, h
)
SELECT CAST(i.color AS INTEGER) AS color,
       CAST((SELECT count(*) FROM vc WHERE vc.color = i.color) AS BIGINT) AS n_vertices,
       CAST((SELECT count(*) FROM ec WHERE ec.cs = i.color AND ec.cd = i.color) AS BIGINT) AS n_edges
FROM range(4) i(color)
