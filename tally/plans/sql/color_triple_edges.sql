WITH g AS (
    SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst
    FROM friend_edges
    WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
),
h AS (SELECT a, b, prime FROM hash_params WHERE family = 'color' AND row_id = 0),
c AS (
    SELECT src, dst,
           ((a * (((src % prime) + prime) % prime) + b) % prime) % 4 AS cs,
           ((a * (((dst % prime) + prime) % prime) + b) % prime) % 4 AS cd
    FROM g, h
),
x AS (SELECT src, dst, list_sort([cs, cd, i]) AS t FROM c, range(4) r(i))
SELECT CAST(t[1] AS INTEGER) AS c1, CAST(t[2] AS INTEGER) AS c2, CAST(t[3] AS INTEGER) AS c3, src, dst FROM x
