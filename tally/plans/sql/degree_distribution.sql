WITH g AS (
    SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst
    FROM friend_edges
    WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
),
deg AS (
    SELECT vertex, count(*) AS degree
    FROM (SELECT src AS vertex FROM g UNION ALL SELECT dst FROM g)
    GROUP BY vertex
)
SELECT CAST(degree AS BIGINT) AS degree, CAST(count(*) AS BIGINT) AS n_vertices FROM deg GROUP BY degree
