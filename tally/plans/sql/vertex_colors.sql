WITH g AS (
    SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst
    FROM friend_edges
    WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
),
h AS (SELECT a, b, prime FROM hash_params WHERE family = 'color' AND row_id = 0),
v AS (SELECT src AS vertex FROM g UNION SELECT dst FROM g)
SELECT vertex, CAST((((a * (((vertex % prime) + prime) % prime) + b) % prime) % 4) AS INTEGER) AS color
FROM v, h
